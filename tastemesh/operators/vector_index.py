"""Approximate nearest-neighbour search over movie vectors, for catalogues too large to brute-force.

Dot-product search reuses ``retrieval``, with the same cells covering all movies. The cell bounds
are tightened beyond what is guaranteed, so each user's search terminates earlier. Each task
calibrates the tightening against the exact search. Nothing is pruned until a list is full, so lists
still fill up.

For cosine similarity all vectors have the same norm, so these bounds prune little. A two-level
``probes`` search is used instead: each movie probes nearby shards, then nearby inverted lists
within them. Every movie is indexed, and the probe range at each level is calibrated against brute
force.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemesh.functions import arrays, probes
from tastemesh.functions.vectors import array_of, dot
from tastemesh.operators.clustering import fit_centres, nearest_centre
from tastemesh.operators.keyed import top_per_key
from tastemesh.operators.retrieval import (
    CANDIDATES_SCHEMA,
    split_oversized_blocks,
    map_block_tiles,
    rank_candidates,
    top_movies,
)
from tastemesh.settings import TOP_N, RANK, Limits
from tastemesh.sources.workspace import checkpoint, checkpoint_with

# Minimum fraction of the exact search results to return.
DEFAULT_RECALL = 0.9

# Approximate number of vectors sampled per shard to fit the shard centroids.
_SAMPLE_PER_SHARD = 1_000


def approx_top_movies(
    users: DataFrame,
    movies: DataFrame,
    excluded: DataFrame,
    n: int = TOP_N,
    recall: float = DEFAULT_RECALL,
) -> DataFrame:
    """Approximate ``retrieval.top_movies`` at the target ``recall``. Scores are exact."""
    return top_movies(users, movies, excluded, n, recall=recall)


def approx_similar_vectors(
    movies: DataFrame, n: int = TOP_N, rank: int = RANK
) -> DataFrame:
    """Return (movie_id, rank, similar_movie_id, similarity) by cosine, skipping zero vectors."""
    with_norms = movies.withColumn("length", F.sqrt(dot("features", "features", rank)))
    normalised = array_of(f"features[{i}] / length" for i in range(rank)).alias(
        "features"
    )
    unit_vectors = checkpoint(
        with_norms.filter("length > 0").select("movie_id", normalised)
    )
    # Among duplicate vectors only the lowest ids can appear in results, so skip indexing the rest.
    duplicate_rank = F.row_number().over(
        Window.partitionBy("features").orderBy("movie_id")
    )
    indexed = unit_vectors.withColumn("copy_no", duplicate_rank).filter(
        f"copy_no <= {n + 1}"
    )
    indexed, n_indexed = checkpoint_with(indexed.drop("copy_no"), "count(*)")

    # Fetch one extra result because each movie matches itself. Each level gets a quarter of the
    # allowed recall loss; the remaining half is a margin for sampling error in the calibration.
    n_candidates = n + 1
    miss_rate = (1 - DEFAULT_RECALL) / 4 * n / (n + 1)
    n_shards = math.ceil(2 * n_indexed / Limits.of(movies.sparkSession).tile_vectors)
    sides = unit_vectors.toDF("user_id", "features"), indexed
    if n_shards > 2 and n_indexed >= n_shards * n_candidates:
        queries, indexed = split_oversized_blocks(
            *_route_to_shards(*sides, n_shards, n_candidates, miss_rate)
        )
    else:
        queries, indexed = (side.selectExpr("*", "0L AS block") for side in sides)
        if n_shards > 2:
            queries, indexed = split_oversized_blocks(queries, indexed)
    kernel = partial(_select_nearest_movies, n=n_candidates, miss_rate=miss_rate)
    candidates = map_block_tiles(
        kernel, CANDIDATES_SCHEMA, queries.withColumn("load", F.lit(1)), indexed
    )
    similar = rank_candidates(candidates.filter("user_id <> movie_id"), n)
    return similar.toDF("movie_id", "rank", "similar_movie_id", "similarity")


def _route_to_shards(
    queries: DataFrame, movies: DataFrame, n_shards: int, n: int, miss_rate: float
) -> tuple[DataFrame, DataFrame]:
    """Replicate each query to its nearby shards and assign each movie to one shard.

    The shard id is stored in ``block``. Every shard holds at least ``n`` movies.
    """
    sample_modulus = max(
        Limits.of(movies.sparkSession).tile_vectors // (2 * _SAMPLE_PER_SHARD), 1
    )
    sample = checkpoint(
        movies.filter(f"pmod(xxhash64(movie_id), {sample_modulus}) = 0")
    )
    centroids = fit_centres(sample, n_shards, initMode="random", maxIter=8)
    while True:
        sharded_movies = checkpoint(
            movies.withColumn("block", nearest_centre(centroids))
        )
        valid_shards = (
            sharded_movies.groupBy("block")
            .count()
            .filter(F.col("count") >= n)
            .collect()
        )
        if len(valid_shards) == len(centroids):
            break
        centroids = centroids[sorted(row.block for row in valid_shards)]
    slack = _calibrate_slack(queries, sharded_movies, centroids, n, miss_rate)

    @F.arrow_udf("array<long>")
    def find_nearby_shards(features: pa.Array) -> pa.Array:
        query_idx, shard_idx = np.nonzero(
            probes.centroid_distance_gaps(arrays.to_matrix(features), centroids)
            <= slack
        )
        return arrays.to_list_array(query_idx, len(features), shard_idx)

    return (
        queries.withColumn("block", F.explode_outer(find_nearby_shards("features"))),
        sharded_movies,
    )


def _calibrate_slack(
    queries: DataFrame,
    movies: DataFrame,
    centroids: np.ndarray,
    n: int,
    miss_rate: float,
) -> float:
    """Calibrate the probe slack from the shards that hold the exact top ``n`` of sampled queries."""
    sampled_queries = queries.orderBy(F.xxhash64("user_id", F.lit("audit"))).limit(
        probes.RECALL_SAMPLE_QUERIES
    )
    query_vectors = np.array([row.features for row in sampled_queries.collect()])

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        thresholds = np.full(len(query_vectors), -np.inf)
        for batch in filter(len, batches):
            movie_vectors = arrays.to_matrix(batch["features"])
            query_idx, movie_idx, scores = probes.exact_nearest(
                query_vectors, movie_vectors, n, thresholds
            )
            is_nth = probes.places(query_idx) == n - 1
            thresholds[query_idx[is_nth]] = scores[is_nth]
            blocks = batch["block"].take(movie_idx)
            yield pa.record_batch({"no": query_idx, "block": blocks, "score": scores})

    candidates = movies.mapInArrow(score_batches, "no long, block long, score double")
    top_n = top_per_key(candidates, ["no"], "score", "block", n).toArrow()
    required_slack = probes.centroid_distance_gaps(query_vectors, centroids)[
        top_n["no"].to_numpy(), top_n["block"].to_numpy()
    ]
    return probes.calibrate_probe_slack(required_slack, miss_rate)


def _select_nearest_movies(users, movies, n: int, miss_rate: float):
    if not len(users) or not len(movies):
        return
    users = users.sort_by("user_id")
    movies = movies.sort_by("movie_id")
    query_vectors = arrays.to_matrix(users["features"])
    movie_vectors = arrays.to_matrix(movies["features"])
    for query_idx, movie_idx, scores in probes.approximate_nearest(
        query_vectors, movie_vectors, n, miss_rate
    ):
        yield users["user_id"].to_numpy()[query_idx], movies["movie_id"].to_numpy()[
            movie_idx
        ], scores, scores
