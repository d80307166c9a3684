"""Streaming jobs that update factor vectors incrementally between full training runs.

Both jobs start from a static rating log and consume a change stream. See ``runner.run_streams``
for ``every``. Each job returns its vectors once the stream terminates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemesh.functions.vectors import array_of
from tastemesh.operators.factors import (
    collect_gram,
    compute_gram,
    compute_gram_rows,
    aggregate_normal_equations,
    solve_factors,
    solve_normal_equations,
    lookup_vectors,
)
from tastemesh.operators.keyed import checkpoint_lookup_table
from tastemesh.operators.losses import AllCells, Gram
from tastemesh.operators.ratings import PAIR_KEY
from tastemesh.sources.keyed_table import KeyedTable
from tastemesh.sources.rating_table import StreamingRatingState
from tastemesh.sources.tables import SCHEMAS, create_small_df
from tastemesh.sources.workspace import checkpoint
from tastemesh.streaming.runner import run_foreach_batch

_GRAM_SCHEMA = "row_no int, n_vectors long, entries array<double>"


def fold_in_users(
    log: DataFrame,
    changes: DataFrame,
    movie_vectors: DataFrame,
    output: str,
    every: str | None = None,
    loss: AllCells = AllCells(),
) -> DataFrame:
    """Refit a user's vector whenever their ratings change, with the movie vectors held fixed."""
    rating_state = StreamingRatingState(log, output)
    gram = compute_gram(movie_vectors, loss.rank)
    vector_table = _open_vector_table(log.sparkSession, output, "user")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        user_ids = rating_state.follow(batch_df, batch_id).select("user_id").distinct()
        fitted = solve_factors(
            rating_state.of(checkpoint_lookup_table(user_ids)),
            movie_vectors,
            loss,
            gram,
        )
        vector_table.upsert(lookup_vectors(user_ids, fitted, loss.rank), batch_id)

    run_foreach_batch(changes, process_batch, output, every)
    return vector_table.read()


def train_online(
    log: DataFrame,
    changes: DataFrame,
    user_vectors: DataFrame,
    movie_vectors: DataFrame,
    output: str,
    every: str | None = None,
    loss: AllCells = AllCells(),
) -> tuple[DataFrame, DataFrame]:
    """Incrementally train the user and movie vectors affected by each batch of changes.

    The batch's users are refitted to all their ratings, then its movies to the new user vectors.
    Each step exactly minimises the training objective over those vectors, so there is no learning
    rate to tune. New users and movies get a vector; those outside the batch are unchanged.

    Each movie's normal-equation sums and both Gram matrices are stored and updated with per-batch
    deltas. A batch therefore aggregates only its own users' ratings, even for a popular movie.
    """
    spark = log.sparkSession
    rating_state = StreamingRatingState(log, output)
    user_store = _FactorStore(user_vectors, output, "user", loss)
    movie_store = _FactorStore(movie_vectors, output, "movie", loss)
    sums_table = KeyedTable(
        spark, f"{output}/sums", "movie_id long, sums array<double>", ["movie_id"]
    )
    sums_table.seed(
        aggregate_normal_equations(rating_state.at_start, user_vectors, loss)
    )
    elementwise_sum = array_of(f"sum(sums[{i}])" for i in range(loss.n_sums)).alias(
        "sums"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changed_keys = rating_state.follow(batch_df, batch_id)
        user_ids, movie_ids = (changed_keys.select(key).distinct() for key in PAIR_KEY)
        changed_users = checkpoint_lookup_table(user_ids)
        retractions = checkpoint(
            rating_state.of(changed_users, batch_id).withColumn(
                "rating", -F.col("rating")
            )
        )
        current_ratings = checkpoint(rating_state.of(changed_users))
        rated_movie_ids = checkpoint_lookup_table(
            retractions.union(current_ratings).select("movie_id").distinct()
        )
        fixed_vectors = _filter_by_ids(
            movie_store.table.read(batch_id), rated_movie_ids
        )
        fitted = solve_factors(
            current_ratings, fixed_vectors, loss, movie_store.gram(batch_id)
        )
        old_vectors, new_vectors = user_store.replace(user_ids, fitted, batch_id)

        deltas = aggregate_normal_equations(retractions, old_vectors, loss).union(
            aggregate_normal_equations(current_ratings, new_vectors, loss)
        )
        updated_sums = (
            _filter_by_ids(sums_table.read(batch_id), rated_movie_ids)
            .union(deltas)
            .groupBy("movie_id")
            .agg(elementwise_sum)
        )
        sums_table.upsert(updated_sums, batch_id)
        fitted = solve_normal_equations(
            _filter_by_ids(sums_table.read(), movie_ids), loss, user_store.gram()
        )
        movie_store.replace(movie_ids, fitted, batch_id)

    run_foreach_batch(changes, process_batch, output, every)
    return user_store.table.read(), movie_store.table.read()


class _FactorStore:
    """Stores the user or movie vectors and their Gram matrix, versioned by batch."""

    def __init__(self, start: DataFrame, output: str, side: str, loss: AllCells):
        spark, self._rank = start.sparkSession, loss.rank
        self.table = _open_vector_table(spark, output, side)
        self.table.seed(start)
        self._grams = KeyedTable(
            spark, f"{output}/{side}_gram", _GRAM_SCHEMA, ["row_no"]
        )
        self._grams.seed(compute_gram_rows(start, loss.rank))

    def gram(self, before: int | None = None) -> Gram:
        return collect_gram(self._grams.read(before))

    def replace(
        self, ids: DataFrame, fitted: DataFrame, batch_id: int
    ) -> tuple[DataFrame, ...]:
        """Upsert the ids' vectors (zeros if not fitted) and return the old and new vectors."""
        old_vectors = checkpoint(_filter_by_ids(self.table.read(batch_id), ids))
        new_vectors = checkpoint(lookup_vectors(ids, fitted, self._rank))
        self.table.upsert(new_vectors, batch_id)
        grams = (
            self.gram(batch_id),
            compute_gram(old_vectors, self._rank),
            compute_gram(new_vectors, self._rank),
        )
        matrix, n_vectors = (
            total - removed + added for total, removed, added in zip(*grams)
        )
        rows = [(row_no, n_vectors, row) for row_no, row in enumerate(matrix.tolist())]
        self._grams.upsert(
            create_small_df(self.table.spark, rows, _GRAM_SCHEMA), batch_id
        )
        return old_vectors, new_vectors


def _open_vector_table(spark: SparkSession, output: str, side: str) -> KeyedTable:
    schema = SCHEMAS[f"{side}_vectors"]
    return KeyedTable(spark, f"{output}/{side}_factors", schema, [f"{side}_id"])


def _filter_by_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    return df.join(ids, ids.columns, "left_semi")
