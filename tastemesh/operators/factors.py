"""Operations on factor vector DataFrames: (user_id, features) or (movie_id, features)."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.functions import arrays
from tastemesh.functions.columns import stable_hash
from tastemesh.functions.vectors import array_of, dot, is_vector, zeros
from tastemesh.operators.keyed import (
    hint_join_if_small,
    create_label_table,
    lookup_join,
    stack,
)
from tastemesh.operators.losses import AllCells, Gram, Loss
from tastemesh.operators.ratings import RATING_COLUMNS, has_ids
from tastemesh.operators.tiles import BlockSplitter
from tastemesh.settings import RANK, REGULARISATION, SEED, Limits
from tastemesh.sources.tables import create_small_df
from tastemesh.sources.workspace import checkpoint_with

OPPOSITE_KEY = {"user_id": "movie_id", "movie_id": "user_id"}

# Hot keys are salted into parts. Many parts per task let hash partitioning balance the load.
_PARTS_PER_TASK = 16


def filter_valid_vectors(vectors: DataFrame, rank: int = RANK) -> DataFrame:
    """Keep vectors with exactly ``rank`` finite elements. Others are treated as missing."""
    return vectors.filter(is_vector("features", rank))


def random_vectors(ids: DataFrame, rank: int = RANK, seed: int = SEED) -> DataFrame:
    """Generate deterministic initial factors, uniform in [0, 1), for a single column of ids."""
    (key,) = ids.columns
    features = F.transform(
        F.sequence(F.lit(0), F.lit(rank - 1)),
        lambda i: stable_hash(F.lit("init"), F.lit(seed), F.col(key), i) / 2**32,
    )
    return ids.withColumn("features", features)


def lookup_vectors(ids: DataFrame, vectors: DataFrame, rank: int = RANK) -> DataFrame:
    """Look up the vector for each id in a single-column DataFrame, defaulting to zeros."""
    joined = ids.join(vectors, ids.columns, "left")
    return joined.withColumn("features", F.coalesce("features", zeros(rank)))


def explode_factors(vectors: DataFrame) -> DataFrame:
    """Explode vectors into one row per element, with ``factor_no`` and ``weight`` columns."""
    # Plain posexplode would make Spark recompute every vector just to check that it is non-empty.
    elements = F.posexplode_outer("features").alias("factor_no", "weight")
    return vectors.select("*", elements).drop("features")


def union_factors(users: DataFrame, movies: DataFrame) -> DataFrame:
    """Union user and movie vectors into (side, id, features)."""
    return users.selectExpr("'user' AS side", "user_id AS id", "features").unionByName(
        movies.selectExpr("'movie' AS side", "movie_id AS id", "features")
    )


def compute_gram_rows(vectors: DataFrame, rank: int = RANK) -> DataFrame:
    """Return the ``rank`` rows of ``F'F`` as (row_no, n_vectors, entries); zeros if input is empty."""
    elements = vectors.selectExpr(
        "features", "posexplode(features) AS (row_no, element)"
    )
    entries = array_of(
        f"coalesce(sum(element * features[{i}]), 0D)" for i in range(rank)
    )
    return (
        stack(
            [elements, create_label_table(vectors.sparkSession, "row_no", range(rank))]
        )
        .groupBy("row_no")
        .agg(F.count("element").alias("n_vectors"), entries.alias("entries"))
    )


def compute_regularised_gram(
    vectors: DataFrame, rank: int = RANK, reg: float = REGULARISATION
) -> DataFrame:
    """Return ``F'F + reg * n_vectors * I`` as (row_no, col_no, entry)."""
    entries = compute_gram_rows(vectors, rank).selectExpr(
        "*", "posexplode(entries) AS (col_no, entry)"
    )
    ridge = F.when(
        F.col("row_no") == F.col("col_no"), reg * F.col("n_vectors")
    ).otherwise(0.0)
    return entries.select("row_no", "col_no", (F.col("entry") + ridge).alias("entry"))


def compute_gram(vectors: DataFrame, rank: int = RANK) -> Gram:
    """Compute the ``rank`` by ``rank`` Gram matrix of a DataFrame of vectors."""
    return collect_gram(compute_gram_rows(vectors, rank))


def collect_gram(gram_rows: DataFrame) -> Gram:
    """Collect the output of ``compute_gram_rows`` into a matrix on the driver."""
    rows = sorted(gram_rows.collect())
    return Gram(np.array([row.entries for row in rows]), rows[0].n_vectors)


def solve_factors(
    ratings: DataFrame,
    fixed_factors: DataFrame,
    loss: Loss = AllCells(),
    gram: Gram | None = None,
) -> DataFrame:
    """Solve for one side's vectors with the other side's held fixed.

    Ids with no rating that matches a fixed vector are omitted; their solution is zero.

    Args:
        fixed_factors: valid movie vectors, to refit users; or valid user vectors, to refit movies.
        gram: the precomputed Gram matrix of ``fixed_factors``, if available.
    """
    gram = gram or compute_gram(fixed_factors, loss.rank)
    if gram.n_vectors <= Limits.of(ratings.sparkSession).broadcast_keys:
        sums = aggregate_normal_equations(ratings, F.broadcast(fixed_factors), loss)
    else:
        sums = aggregate_normal_equations(ratings, fixed_factors, loss, gram.n_vectors)
    return solve_normal_equations(sums, loss, gram)


def aggregate_normal_equations(
    ratings: DataFrame,
    fixed_factors: DataFrame,
    loss: Loss,
    n_vectors: int | None = None,
) -> DataFrame:
    """Join ratings to the fixed vectors and aggregate loss terms into ``sums`` per opposite-side id.

    Args:
        n_vectors: the row count of a large ``fixed_factors``. If given, task sizes are bounded.
    """
    key = "movie_id" if "movie_id" in fixed_factors.columns else "user_id"
    joined = (
        _join_balanced(ratings, fixed_factors, key, n_vectors)
        if n_vectors
        else lookup_join(ratings, fixed_factors, key)
    )
    sums = F.array(*map(F.sum, loss.terms(F.col("rating"), F.col("features"))))
    return joined.groupBy(OPPOSITE_KEY[key]).agg(sums.alias("sums"))


def _join_balanced(
    ratings: DataFrame, fixed_factors: DataFrame, key: str, n_vectors: int
) -> DataFrame:
    """Join ratings to vectors in tasks of about ``Limits.tile_rows`` rows, salting hot keys.

    Spark sizes tasks and splits skewed partitions by the byte size of the narrow rating rows. It
    does not account for the wide row of sums that a task then holds for each rater.
    """
    spark = ratings.sparkSession
    rows_per_task = Limits.of(ratings.sparkSession).tile_rows
    ratings, n_ratings = checkpoint_with(ratings.select(RATING_COLUMNS), "count(*)")
    splitter = BlockSplitter(
        ratings, math.ceil(rows_per_task / _PARTS_PER_TASK), total=n_ratings, key=key
    )
    n_partitions = max(
        math.ceil((n_ratings + n_vectors) / rows_per_task),
        spark.sparkContext.defaultParallelism,
    )
    join_keys = [key]
    if splitter.needed:
        ratings = splitter.divide(ratings, OPPOSITE_KEY[key])
        fixed_factors = splitter.replicate(fixed_factors)
        join_keys.append("part")
    return ratings.repartition(n_partitions, *join_keys).join(
        fixed_factors.repartition(n_partitions, *join_keys), join_keys
    )


def solve_normal_equations(df: DataFrame, loss: Loss, gram: Gram) -> DataFrame:
    """Replace ``sums`` with the solved ``features``, given the Gram matrix of the fixed side."""

    @F.arrow_udf("array<double>")
    def solve(sums: pa.Array) -> pa.Array:
        return arrays.to_vectors(loss.solve(arrays.to_matrix(sums), gram))

    return df.withColumn("features", solve("sums")).drop("sums")


def compute_influence_vectors(
    fixed_factors: DataFrame, loss: AllCells, gram: Gram
) -> DataFrame:
    """Return, as ``features``, each fixed vector's contribution to a fitted vector per rating unit."""
    return solve_normal_equations(
        fixed_factors.withColumnRenamed("features", "sums"), loss, gram
    )


def score_pairs(
    pairs: DataFrame, users: DataFrame, movies: DataFrame, rank: int = RANK
) -> DataFrame:
    """Add ``score``, the dot product of the user and movie vectors, and ``status`` to each row.

    The score is null unless the status is ``scored``; other statuses indicate what is missing.
    """
    joined = lookup_join(
        pairs, users.selectExpr("user_id", "features AS x"), "user_id", "left"
    )
    joined = lookup_join(
        joined, movies.selectExpr("movie_id", "features AS y"), "movie_id", "left"
    )
    status = (
        F.when(~has_ids(), "invalid")
        .when(F.isnull("x"), "unknown_user")
        .when(F.isnull("y"), "unknown_movie")
        .otherwise("scored")
    )
    return joined.select(
        *pairs.columns, status.alias("status"), dot("x", "y", rank).alias("score")
    )


@dataclass(frozen=True)
class ReconstructionEvaluator:
    """Reconstruction error of ``XY'`` on the full matrix R, without materialising unrated cells.

    ``|R - XY'|^2 = sum(r^2) - 2 * sum(r * score) + trace(X'X * Y'Y)``, with sums over rated cells.
    """

    users: Gram
    movies: Gram
    rating_squares: float
    rating_times_score: float
    reg: float = REGULARISATION

    @property
    def squared_error(self) -> float:
        """The sum of squared errors over all cells."""
        sum_squared_scores = float(np.vdot(self.users.matrix, self.movies.matrix))
        return max(
            self.rating_squares - 2 * self.rating_times_score + sum_squared_scores, 0.0
        )

    @property
    def rmse(self) -> float | None:
        """The root mean squared error over all cells, or None if the matrix is empty."""
        n_cells = self.users.n_vectors * self.movies.n_vectors
        return math.sqrt(self.squared_error / n_cells) if n_cells else None

    @property
    def objective(self) -> float:
        """The squared error plus the regularisation terms of ``AllCells``."""
        user_penalty = self.movies.n_vectors * np.trace(self.users.matrix)
        movie_penalty = self.users.n_vectors * np.trace(self.movies.matrix)
        return self.squared_error + self.reg * float(user_penalty + movie_penalty)


def reconstruction_report(
    ratings: DataFrame, users: DataFrame, movies: DataFrame, loss: AllCells = AllCells()
) -> DataFrame:
    """Return a single-row report of the reconstruction error over all cells and over rated cells."""
    grams = compute_gram(users, loss.rank), compute_gram(movies, loss.rank)
    # Each rating carries its user vector into the movie join. Ordered by user, the repeated vectors
    # compress well in the shuffle.
    rated_stats = (
        score_pairs(
            ratings, users, hint_join_if_small(movies, grams[1].n_vectors), loss.rank
        )
        .filter("status = 'scored'")
        .selectExpr(
            "count(*) AS n",
            "coalesce(sum(rating * rating), 0D) AS squares",
            "coalesce(sum(rating * score), 0D) AS products",
            "sqrt(avg(pow(rating - score, 2))) AS rmse",
        )
        .first()
    )
    evaluator = ReconstructionEvaluator(
        *grams, rated_stats.squares, rated_stats.products, loss.reg
    )
    counts = evaluator.users.n_vectors, evaluator.movies.n_vectors, rated_stats.n
    return create_small_df(
        ratings.sparkSession,
        [(*counts, evaluator.rmse, rated_stats.rmse, evaluator.objective)],
        "n_users long, n_movies long, n_rated long, "
        "rmse double, rated_rmse double, objective double",
    )
