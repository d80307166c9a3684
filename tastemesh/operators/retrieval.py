"""Exact maximum inner product search for each user's top movies.

Movies with similar vectors are clustered, and a user is routed only to clusters whose upper bound
could beat their current n-th best candidate. This pruning applies at two levels: it decides which
shards of a large catalogue are searched for a user, and which ``cells`` of a shard are scored.

A vector's norm bounds its score. Every user is therefore first searched against the *head* of a
large catalogue, its highest-norm vectors, and is routed to the shards only if a lower-norm vector
could still enter their top n.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.functions import arrays, cells
from tastemesh.functions.columns import is_rated, ranking_key
from tastemesh.operators.clustering import fit_centres, nearest_centre
from tastemesh.operators.keyed import (
    broadcast_if_small,
    lookup_join,
    stack,
    top_per_key,
)
from tastemesh.operators.ratings import PAIR_KEY
from tastemesh.operators.tiles import BlockSplitter, map_tiles
from tastemesh.settings import MAX_RATING, TOP_N, Limits
from tastemesh.sources.workspace import checkpoint, checkpoint_with

CANDIDATES_SCHEMA = "user_id long, movie_id long, score double, merit double"
_SHARD_BOUNDS_SCHEMA = "block long, lowest_id long, centre array<double>, axes array<array<double>>, longest double"
_L2_NORM_SQL = "sqrt(aggregate(features, 0D, (sum, next) -> sum + next * next))"
_MIN_USERS_PER_TILE = 1_000
_RATINGS_PER_VECTOR = 16

# Fractions of a tile allotted to the head's highest-norm vectors and to its lowest ids.
_HEAD_LONGEST, _HEAD_LOWEST = 1 / 4, 1 / 32


def top_movies(
    users: DataFrame,
    movies: DataFrame,
    rated: DataFrame,
    n: int = TOP_N,
    penalty: float = math.inf,
    recall: float = 1.0,
) -> DataFrame:
    """Return (user_id, rank, movie_id, score) for each user's top ``n`` movies.

    Args:
        users, movies: valid vectors of the same rank.
        rated: (user_id, movie_id) pairs that are ranked ``penalty`` lower. By default that excludes
            them. The returned score never includes the penalty.
        recall: below 1, the searches of the head and of a user's most promising shard may each miss
            up to ``(1 - recall) / 2``; see ``cells.tune_search_for_recall``. All other shards are
            searched exactly.
    """
    if not 0 < recall <= 1:
        raise ValueError("recall must be above 0 and at most 1")
    shard_size = Limits.of(users.sparkSession).tile_vectors
    search = partial(search_blocks, n=n, penalty=penalty, recall=recall)
    movies, n_movies = checkpoint_with(
        movies.selectExpr("*", "0L AS block"), "count(*)"
    )
    if n_movies <= shard_size:
        return rank_candidates(
            search(users.selectExpr("*", "0L AS block"), movies, rated), n
        )

    search = partial(search, recall=(1 + recall) / 2)
    users, head = checkpoint(users), _CatalogueHead(movies, n_movies, shard_size)
    head_candidates = checkpoint(
        search(users.selectExpr("*", "0L AS block"), head.movies, rated)
    )
    pending_users, n_pending = checkpoint_with(
        head.unsettled(users, _get_top_n_thresholds(head_candidates, n)), "count(*)"
    )
    if not n_pending or not head.n_others:
        return rank_candidates(head_candidates, n)

    pending_users = broadcast_if_small(pending_users, n_pending)
    users, rated, current_top = (
        lookup_join(df, pending_users, "user_id", "left_semi")
        for df in (users, rated, head_candidates)
    )
    shards, rated = _CatalogueShards(
        head.others, head.n_others, shard_size
    ), checkpoint(rated.select(PAIR_KEY))
    users = checkpoint(shards.first_stop(users))
    first_shard_candidates = checkpoint(search(users, shards.movies, rated))
    current_top = top_per_key(
        current_top.unionByName(first_shard_candidates),
        ["user_id"],
        "merit",
        "movie_id",
        n,
    )
    other_candidates = search(
        shards.further_stops(users, _get_top_n_thresholds(current_top, n)),
        shards.movies,
        rated,
        recall=1.0,
    )
    return rank_candidates(
        stack([head_candidates, first_shard_candidates, other_candidates]), n
    )


def best_movies(users: DataFrame, movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return (user_id, movie_id, score) for each user's top movie, penalising rated movies.

    Rated movies rank ``MAX_RATING`` lower but are not excluded, so even a user who rated everything
    gets a movie.
    """
    rated = ratings.filter(is_rated(F.col("rating")))
    return top_movies(users, movies, rated, 1, MAX_RATING).drop("rank")


def score_all_pairs(users: DataFrame, movies: DataFrame, rated: DataFrame) -> DataFrame:
    """Return (user_id, movie_id, score, rated) for every user-movie pair, computed tile by tile."""
    movies, n_movies = checkpoint_with(movies, "count(*)")
    n_shards = max(math.ceil(n_movies / Limits.of(users.sparkSession).tile_vectors), 1)
    return _map_blocks_with_rated(
        _score_cells,
        "user_id long, movie_id long, score double, rated boolean",
        users.selectExpr("*", f"explode(sequence(0L, {n_shards - 1})) AS block"),
        movies.selectExpr("*", f"pmod(xxhash64(movie_id), {n_shards}) AS block"),
        rated,
    )


def search_blocks(
    users: DataFrame, movies: DataFrame, rated: DataFrame, n: int, **settings: float
) -> DataFrame:
    """Return each user's top movies within each ``block`` that the user is assigned to.

    A block's movies must fit in one tile. For ``merit`` and the settings, see
    ``cells.tune_search_for_recall``.
    """
    return _map_blocks_with_rated(
        partial(_select_top_movies, n=n, **settings),
        CANDIDATES_SCHEMA,
        users,
        movies,
        rated,
    )


def split_oversized_blocks(
    users: DataFrame, movies: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split each block whose movies exceed one tile, and replicate its users to every part."""
    splitter = BlockSplitter(movies, Limits.of(movies.sparkSession).tile_vectors)
    block = F.xxhash64("block", "part")
    users, movies = splitter.replicate(users), splitter.divide(movies, "movie_id")
    return tuple(df.withColumn("block", block).drop("part") for df in (users, movies))


def rank_candidates(candidates: DataFrame, n: int) -> DataFrame:
    """Merge the results of ``search_blocks`` into each user's top ``n``."""
    top_n = top_per_key(candidates, ["user_id"], "merit", "movie_id", n)
    return top_n.select("user_id", "rank", "movie_id", "score")


def _get_top_n_thresholds(candidates: DataFrame, n: int) -> DataFrame:
    """Return (user_id, floor, floor_id): the lowest-ranked candidate of users with exactly ``n``."""
    lowest_ranked = F.max(
        F.struct(-ranking_key(F.col("merit")), "movie_id", "merit")
    ).alias("last")
    full_lists = (
        candidates.groupBy("user_id")
        .agg(lowest_ranked, F.expr("count(*) AS n"))
        .filter(F.col("n") == n)
    )
    return full_lists.selectExpr(
        "user_id", "last.merit AS floor", "last.movie_id AS floor_id"
    )


class _CatalogueHead:
    """The highest-norm vectors of a large catalogue, plus its lowest ids, which win score ties.

    Attributes:
        movies, others: the head, which fits in one tile, and the ``n_others`` movies outside it.
    """

    def __init__(self, movies: DataFrame, n_movies: int, size: int):
        norm_fraction, id_fraction = (
            fraction * size / n_movies for fraction in (_HEAD_LONGEST, _HEAD_LOWEST)
        )
        accuracy = math.ceil(4 / id_fraction)
        norm_cutoff, id_cutoff = movies.agg(
            F.percentile_approx(F.expr(_L2_NORM_SQL), 1 - norm_fraction, accuracy),
            F.percentile_approx("movie_id", id_fraction, accuracy),
        ).first()
        in_head = (F.expr(_L2_NORM_SQL) > norm_cutoff) | (
            F.col("movie_id") <= id_cutoff
        )
        self.movies = checkpoint(movies.filter(in_head))
        self.others = movies.filter(~in_head)
        self.n_others, self._longest, self._lowest_id = self.others.selectExpr(
            "count(*)",
            f"coalesce(max({_L2_NORM_SQL}), 0)",
            "coalesce(min(movie_id), 0)",
        ).first()

    def unsettled(self, users: DataFrame, floors: DataFrame) -> DataFrame:
        """Return each ``user_id`` whose top n could still include a movie outside the head."""
        bound = ranking_key(
            F.expr(_L2_NORM_SQL) * self._longest * (1 + cells.BOUND_MARGIN)
        )
        user_bounds = users.select("user_id", bound.alias("offered")).join(
            floors, "user_id", "left"
        )
        upper_bound = F.col("offered")
        threshold = ranking_key(F.col("floor"))
        wins_tie = (upper_bound == threshold) & (F.col("floor_id") > self._lowest_id)
        return user_bounds.filter(
            threshold.isNull() | (upper_bound > threshold) | wins_tie
        ).select("user_id")


class _CatalogueShards:
    """A large catalogue split into tile-sized blocks of similar vectors, each with score bounds."""

    def __init__(self, movies: DataFrame, n_movies: int, size: int):
        n_centres = max(math.ceil(2 * n_movies / size), 2)
        centres = fit_centres(movies, n_centres, initMode="random", maxIter=4)
        clustered = checkpoint(movies.withColumn("block", nearest_centre(centres)))
        sharded = BlockSplitter(clustered, size).divide(clustered, "movie_id")
        self.movies = sharded.withColumn("block", F.xxhash64("block", "part")).drop(
            "part"
        )
        shard_bounds = (
            self.movies.groupBy("block")
            .applyInArrow(_compute_shard_bounds, _SHARD_BOUNDS_SCHEMA)
            .collect()
        )
        self._blocks = np.array([row.block for row in shard_bounds])
        self._lowest_ids = [row.lowest_id for row in shard_bounds]
        self._outlines = [
            cells.Outline(*map(np.array, row[2:])) for row in shard_bounds
        ]

    def first_stop(self, users: DataFrame) -> DataFrame:
        """Add each user's most promising ``block``, which is searched first."""
        blocks, outlines = self._blocks, self._outlines

        @F.arrow_udf("long")
        def select_best_block(features: pa.Array) -> pa.Array:
            return pa.array(
                blocks[
                    cells.select_best_partitions(arrays.to_matrix(features), outlines)
                ]
            )

        return users.withColumn("block", select_best_block("features"))

    def further_stops(self, users: DataFrame, floors: DataFrame) -> DataFrame:
        """Replicate each user to the other blocks that could improve their current top n."""
        blocks = self._blocks
        shards = list(zip(self._outlines, self._lowest_ids))

        @F.arrow_udf("array<long>")
        def find_candidate_blocks(
            features: pa.Array, threshold: pa.Array, threshold_id: pa.Array
        ) -> pa.Array:
            x = arrays.to_matrix(features)
            thresholds = (threshold.to_numpy(), threshold_id.to_numpy())
            can_improve = [
                cells.can_enter_top_n(outline.bounds(x), lowest_id, *thresholds)
                for outline, lowest_id in shards
            ]
            row, shard = np.nonzero(np.transpose(can_improve))
            return arrays.to_list_array(row, len(x), blocks[shard])

        threshold_columns = F.coalesce("floor", F.lit(-math.inf)), F.expr(
            "coalesce(floor_id, 0)"
        )
        candidate_blocks = find_candidate_blocks("features", *threshold_columns)
        return (
            users.join(floors, "user_id", "left")
            .withColumn("stop", F.explode_outer(candidate_blocks))
            .filter("stop != block")
            .selectExpr("user_id", "features", "stop AS block")
        )


def _compute_shard_bounds(shard: pa.Table) -> pa.Table:
    outline = cells.Outline.around(arrays.to_matrix(shard["features"]))
    fields = {name: [value.tolist()] for name, value in outline._asdict().items()}
    lowest_id = shard["movie_id"].to_numpy().min(keepdims=True).astype(np.int64)
    return pa.table({"block": shard["block"][:1], "lowest_id": lowest_id, **fields})


def _map_blocks_with_rated(
    kernel, schema: str, users: DataFrame, movies: DataFrame, rated: DataFrame
):
    """Run ``map_block_tiles`` with a list of the movies each user has ``rated`` in the block."""
    rated_by_block = (
        lookup_join(
            rated, broadcast_if_small(movies.select("movie_id", "block")), "movie_id"
        )
        .groupBy("user_id", "block")
        .agg(F.collect_set("movie_id").alias("rated"))
    )
    users = (
        users.join(rated_by_block, ["user_id", "block"], "left")
        .withColumn("rated", F.expr("coalesce(rated, array())"))
        .withColumn("load", 1 + F.size("rated") / _RATINGS_PER_VECTOR)
    )
    return map_block_tiles(kernel, schema, users, movies)


def map_block_tiles(
    kernel, schema: str, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Run ``kernel`` on tiles that hold all of a block's movies, splitting its users by ``load``."""
    spark = users.sparkSession
    aggregates = "coalesce(sum(load), 1)", "approx_count_distinct(block, 0.2)"
    users, total_load, n_blocks = checkpoint_with(users, *aggregates)
    n_cores = spark.sparkContext.defaultParallelism
    load_per_core = max(math.ceil(total_load / n_cores), _MIN_USERS_PER_TILE)
    tile_load = min(load_per_core, Limits.of(spark).tile_vectors)
    # Even with few users, avoid sending many blocks of movies to a single task.
    n_tasks = max(math.ceil(total_load / tile_load), min(n_blocks, n_cores))
    splitter = BlockSplitter(users, tile_load, "load", total_load)
    if splitter.needed:
        # Even a few movies can produce many replicas, so spread the replication over many tasks.
        movies = movies.repartition(n_tasks, "movie_id")
    return map_tiles(
        kernel,
        schema,
        n_tasks,
        users=splitter.divide(users.drop("load"), "user_id"),
        movies=splitter.replicate(movies),
    )


def _get_rated_indices(users, movie_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of a tile's rated cells, ordered by row."""
    row, rated_ids = arrays.flatten(users, "rated")
    return row, np.searchsorted(movie_ids, rated_ids)


def _score_cells(users, movies):
    if not len(users) or not len(movies):
        return
    movies = movies.sort_by("movie_id")
    user_ids = users["user_id"].to_numpy()
    movie_ids = movies["movie_id"].to_numpy()
    x = arrays.to_matrix(users["features"])
    y = arrays.to_matrix(movies["features"])
    for batch in arrays.batch_slices_by_cost(np.full(len(x), len(y))):
        scores = x[batch] @ y.T
        rated = np.zeros(scores.shape, dtype=bool)
        rated[_get_rated_indices(users[batch], movie_ids)] = True
        ids = user_ids[batch].repeat(len(y)), np.tile(movie_ids, len(scores))
        yield *ids, scores.ravel(), rated.ravel()


def _select_top_movies(users, movies, **settings):
    if not len(users) or not len(movies):
        return
    users = users.sort_by("user_id")
    movies = movies.sort_by("movie_id")
    movie_ids = movies["movie_id"].to_numpy()
    x = arrays.to_matrix(users["features"])
    y = arrays.to_matrix(movies["features"])
    result = cells.tune_search_for_recall(
        x, y, _get_rated_indices(users, movie_ids), **settings
    )
    row, position = np.nonzero(result.merits > -np.inf)
    column = result.columns[row, position]
    score = np.einsum("ij,ij->i", x[row], y[column])
    yield users["user_id"].to_numpy()[row], movie_ids[column], score, result.merits[
        row, position
    ]
