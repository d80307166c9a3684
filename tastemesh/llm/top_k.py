"""Exact top-k inner-product search, score-at-a-time over an impact-ordered index.

Based on Anh and Moffat, "Pruned Query Evaluation Using Pre-Computed Impacts" (2006), with an
early-termination rule that keeps the results exact.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemesh.functions.arrays import concat_ranges
from tastemesh.llm.packets import MOST_TASKS, pack, unpack
from tastemesh.llm.staging import materialize_to_parquet
from tastemesh.llm.words import counts_to_offsets, run_starts

QUANTIZATION_SCALE = 256
VECTORS_PER_SHARD = 8_192
QUERIES_PER_BLOCK = 8_192

# Number of impact levels on either side of zero.
IMPACT_LEVELS = 32

# Candidates are pruned after reading each of these fractions of the postings. The scan stops early
# once at most _RESCORE_FRACTION of the shard remains to be rescored.
_EARLY_STOP_FRACTIONS = (0.4, 0.55, 0.7, 0.85)
_RESCORE_FRACTION = 1 / 8

_TASKS_PER_CORE = 4
_TILES_PER_TASK = 16
_MIN_QUERIES = 256
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_ROUNDING_TOLERANCE = 1e-9
_HITS_SCHEMA = "query_row long, query_id long, vec_id long, score long"


def quantize_embeddings(
    embeddings: DataFrame, scale: int = QUANTIZATION_SCALE
) -> DataFrame:
    """Return (vec_id, vector), quantising each ``embedding`` component to ``floor(scale * x)``.

    Drops rows with a null id, a null vector, or a null, NaN or infinite component.
    """
    components = F.col("embedding").cast("array<double>")
    is_finite = F.forall(
        components, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return embeddings.filter(F.col("vec_id").isNotNull() & is_finite).select(
        F.col("vec_id").cast("long"),
        F.transform(components, lambda x: F.floor(scale * x)).alias("vector"),
    )


class ImpactIndex:
    """Index over all rows returned by ``quantize_embeddings``, stored in bounded-size shards."""

    def __init__(self, vectors: DataFrame, vectors_per_shard: int = VECTORS_PER_SHARD):
        rows = _materialize_with_row_ids(vectors, "index-vectors")
        self._n_shards = max(1, math.ceil(rows.count() / vectors_per_shard))
        shard = F.pmod(F.xxhash64("row"), F.lit(self._n_shards))
        schema = "shard long, " + ", ".join(f"{name} binary" for name in Shard._fields)
        shards = (
            rows.withColumn("shard", shard)
            .groupBy("shard")
            .applyInArrow(_build_shard_index, schema)
        )
        self._shards = materialize_to_parquet(shards, "impact-index")

    def search(
        self, queries: DataFrame, k: int, block_queries: int = QUERIES_PER_BLOCK
    ) -> DataFrame:
        """Return (query_id, rank, vec_id, score) for up to ``k`` top inner products per query.

        Ties are broken by ascending id. Vectors with the query's own id are excluded. Duplicate
        rows are otherwise treated as separate candidates or queries. Shorter vectors are
        zero-padded, and scores are clamped to the int64 range. Each (shard, query block) tile is
        searched separately and emits at most ``k`` rows per query.
        """
        queries = _materialize_with_row_ids(queries, "index-queries")
        target_tasks = (
            _TASKS_PER_CORE * queries.sparkSession.sparkContext.defaultParallelism
        )
        n_blocks = choose_query_block_count(
            queries.count(), self._n_shards, target_tasks, block_queries
        )
        shard_tiles = self._shards.selectExpr(
            "*", f"explode(sequence(0L, {n_blocks - 1})) AS block"
        )
        query_tiles = queries.selectExpr(
            "*",
            f"explode(sequence(0L, {self._n_shards - 1})) AS shard",
            f"pmod(xxhash64(row), {n_blocks}) AS block",
        )
        # Tiles are cheap to shuffle but slow to search, so base the partition count on the tile count.
        n_tiles = self._n_shards * n_blocks
        n_partitions = min(
            n_tiles, max(target_tasks, n_tiles // _TILES_PER_TASK), MOST_TASKS
        )
        query_tiles, shard_tiles = (
            df.repartition(n_partitions, "shard", "block").groupBy("shard", "block")
            for df in (query_tiles, shard_tiles)
        )
        hits = query_tiles.cogroup(shard_tiles).applyInArrow(
            lambda left, right: _search_tile(left, right, k), _HITS_SCHEMA
        )
        rank_window = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
        ranked = hits.withColumn("rank", F.row_number().over(rank_window)).filter(
            F.col("rank") <= k
        )
        return ranked.select("query_id", "rank", "vec_id", "score")


def choose_query_block_count(
    n_queries: int, n_shards: int, n_tasks: int, block_queries: int
) -> int:
    """Use only as many blocks as parallelism or block size requires, as each replicates the index."""
    blocks_for_parallelism = min(n_tasks / n_shards, n_queries / _MIN_QUERIES)
    return math.ceil(max(1, blocks_for_parallelism, n_queries / block_queries))


class Shard(NamedTuple):
    """One index shard: vectors and their posting lists.

    Attributes:
        vectors: one row per entry in ``ids``, used for rescoring.
        segments: four rows holding each segment's dimension, minimum, maximum and size. A segment
            groups the vectors with the same quantised impact in one dimension. Zero components
            are not indexed.
        postings: the vector indices of all segments, concatenated.
    """

    ids: np.ndarray
    vectors: np.ndarray
    segments: np.ndarray
    postings: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> "Shard":
        dim_idx, vector_idx = np.nonzero(vectors.T)
        values = vectors[vector_idx, dim_idx]
        magnitudes = np.abs(values.astype(float))
        # Use a quantile, not the maximum: outliers would collapse all other values into one level.
        step = (
            np.ceil(np.quantile(magnitudes, 0.999) / IMPACT_LEVELS)
            if len(values)
            else 1
        )
        impacts = np.sign(values) * np.ceil(magnitudes / step)
        order = np.lexsort((impacts, dim_idx))
        starts = run_starts(dim_idx, impacts[order])
        values = values[order]
        bounds = np.minimum.reduceat(values, starts), np.maximum.reduceat(
            values, starts
        )
        sizes = np.diff(starts, append=len(order))
        return cls(
            ids, vectors, np.stack([dim_idx[starts], *bounds, sizes]), vector_idx[order]
        )


class ShardSearcher:
    """Searches one shard and tracks the number of postings read and vectors rescored."""

    def __init__(self, shard: Shard):
        self._shard = shard
        self._dimension, low, high, self._sizes = shard.segments
        low, high = low.astype(float), high.astype(float)
        self._middle = (low + high) / 2
        self._radius = (high - low) / 2
        self._reach = np.maximum(np.abs(low), np.abs(high))
        self._starts, self._dimension_starts = counts_to_offsets(
            self._sizes
        ), run_starts(self._dimension)
        self.postings_read = self.rescored = 0

    def best(
        self, query: np.ndarray, query_id: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of the shard's top ``k`` vectors, excluding ``query_id``."""
        candidates, score_bound = self._possible_members(
            query, self._shard.ids != query_id, k
        )
        self.rescored += len(candidates)
        if score_bound < _HIGHEST / 2:
            scores = self._shard.vectors[candidates] @ query
        else:
            scores = self._shard.vectors[candidates].astype(object) @ query.astype(
                object
            )
            scores = scores.clip(_LOWEST, _HIGHEST).astype(np.int64)
        ids = self._shard.ids[candidates]
        order = np.lexsort((ids, ~scores))[:k]
        return ids[order], scores[order]

    def _possible_members(
        self, query: np.ndarray, eligible_mask: np.ndarray, k: int
    ) -> tuple:
        """Return the top-k candidates that survive pruning, and a bound on any absolute score.

        A vector belongs to at most one segment per dimension. The error in that component is
        bounded by the segment's half-width (``_radius``) once the segment has been read, and by
        its maximum absolute value (``_reach``) until then.
        """
        weights = query[self._dimension].astype(float)
        error_bounds = np.abs(weights) * self._reach
        score_bound = np.maximum.reduceat(error_bounds, self._dimension_starts).sum()
        order = np.argsort(-error_bounds)[: np.count_nonzero(error_bounds)]
        cum_postings = np.cumsum(self._sizes[order])
        prune_points = np.searchsorted(
            cum_postings,
            np.multiply(_EARLY_STOP_FRACTIONS, cum_postings.max(initial=0)),
            "right",
        )
        approx_scores = np.zeros(len(eligible_mask))
        candidates = np.flatnonzero(eligible_mask)
        for segments in np.split(order, prune_points):
            if len(candidates) <= max(k, _RESCORE_FRACTION * len(eligible_mask)):
                break
            sizes = self._sizes[segments]
            postings = self._shard.postings[
                concat_ranges(self._starts[segments], sizes)
            ]
            impacts = np.repeat(weights[segments] * self._middle[segments], sizes)
            approx_scores += np.bincount(postings, impacts, len(approx_scores))
            self.postings_read += len(postings)
            error_bounds[segments] = np.abs(weights[segments]) * self._radius[segments]
            max_error = (
                np.maximum.reduceat(error_bounds, self._dimension_starts).sum()
                + _ROUNDING_TOLERANCE * score_bound
            )
            kth_score = np.partition(approx_scores[candidates], -k)[-k]
            candidates = candidates[
                approx_scores[candidates] + max_error >= kth_score - max_error
            ]
        return candidates, score_bound


def _materialize_with_row_ids(vectors: DataFrame, name: str) -> DataFrame:
    row_id = F.monotonically_increasing_id().alias("row")
    return materialize_to_parquet(vectors.select("vec_id", "vector", row_id), name)


def _matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as rows, truncated or zero-padded to ``width`` (default: the longest vector)."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), width or 0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def _build_shard_index(rows: pa.Table) -> pa.Table:
    shard = Shard.of(rows["vec_id"].to_numpy(), _matrix(rows["vector"]))
    packed_columns = {
        name: [pack(array.ravel())] for name, array in shard._asdict().items()
    }
    return pa.table({"shard": rows["shard"][:1], **packed_columns})


def _search_tile(queries: pa.Table, shards: pa.Table, k: int) -> pa.Table:
    hits = [np.zeros((4, 0), np.int64)]
    if len(queries) and len(shards):
        ids, vectors, segments, postings = (
            unpack(shards[field][0].as_py())[0] for field in Shard._fields
        )
        vectors = vectors.reshape(len(ids), len(vectors) // len(ids))
        searcher = ShardSearcher(
            Shard(ids, vectors, segments.reshape(4, len(segments) // 4), postings)
        )
        query_keys = zip(
            queries["row"].to_pylist(), queries["vec_id"].to_pylist(), strict=True
        )
        for key, query in zip(
            query_keys, _matrix(queries["vector"], vectors.shape[1]), strict=True
        ):
            hits.append(
                np.stack(np.broadcast_arrays(*key, *searcher.best(query, key[1], k)))
            )
    return pa.table(list(np.hstack(hits)), ["query_row", "query_id", "vec_id", "score"])
