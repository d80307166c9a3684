"""Balance shards by byte size without splitting groups, using Karmarkar-Karp differencing."""

import heapq
import math
from collections.abc import Sequence
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemesh.llm.staging import (
    hash_range_bucket,
    materialize_to_parquet,
    with_prefix_sum,
)
from tastemesh.llm.words import text_or_empty

ROW_OVERHEAD = 16

# Approximate number of groups per shard that each task balances.
GROUPS_PER_SHARD = 512

# Groups larger than this multiple of the mean size are assigned first.
_HEAVY_GROUP_FACTOR = 16


def assign_shards(
    documents: DataFrame,
    n_shards: int,
    group: Column | None = None,
    keep: Sequence[str | Column] = ("doc_id",),
    groups_per_shard: int = GROUPS_PER_SHARD,
) -> DataFrame:
    """Return (row, size, shard, slot) for every input row; ``row`` holds the ``keep`` columns.

    A row's size is the UTF-8 byte length of its text (0 for null) plus ``ROW_OVERHEAD``. Rows with
    the same ``group`` key go to the same shard. The default key is the text, with null treated as
    empty. A group larger than the target shard size therefore produces an oversized shard, and the
    remaining groups are balanced across the other shards. ``slot`` is the row's zero-based position
    in a deterministic shuffle of its shard; duplicate rows get distinct slots. Texts of any length
    are only measured and hashed, never split across shards.
    """
    if n_shards < 1:
        raise ValueError(f"there must be at least one shard: {n_shards}")
    rows = documents.select(
        F.struct(*keep).alias("row"),
        (F.octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD).alias("size"),
        F.xxhash64(text_or_empty() if group is None else group).alias("group"),
        F.xxhash64("doc_id", "text").alias("luck"),
    )
    rows = materialize_to_parquet(rows, "shard-rows")
    groups = materialize_to_parquet(
        rows.groupBy("group").agg(F.sum("size").alias("bytes")), "shard-groups"
    )
    assigned = rows.join(
        _assign_groups_to_shards(groups, n_shards, n_shards * groups_per_shard).drop(
            "bytes"
        ),
        "group",
    )
    assigned = materialize_to_parquet(assigned.drop("group"), "placed-rows")
    slots = with_prefix_sum(
        assigned, "slot", F.lit(1), ["shard"], hash_range_bucket("luck"), ["luck"]
    )
    return slots.select("row", "size", "shard", "slot")


def write_shards(
    documents: DataFrame, n_shards: int, path: str, group: Column | None = None
) -> None:
    """Write Parquet to a new directory, partitioned as ``shard=<n>`` and sorted by slot.

    The input columns are nested in the ``row`` struct to avoid name collisions.
    """
    rows = assign_shards(documents, n_shards, group, keep=["*"])
    sorted_rows = rows.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_rows.write.partitionBy("shard").parquet(path)


def largest_differencing(sizes: Sequence[int], loads: Sequence[float]) -> np.ndarray:
    """Return a shard index for each size, balancing shards that start with the given loads.

    Each item starts as its own partial partition, and the initial loads form one more. The two
    partitions with the largest spread are merged, pairing the largest subset of one with the
    smallest of the other, until one remains. A partition stores only its non-empty subsets, as
    (sum, members) in descending order of sum. The member ``~n`` identifies shard n.
    """
    n_shards = len(loads)

    def make_heap_entry(subsets: list, tiebreaker: int) -> tuple:
        subsets.sort(key=itemgetter(0), reverse=True)
        min_sum = subsets[-1][0] if len(subsets) == n_shards else 0
        return min_sum - subsets[0][0], tiebreaker, subsets

    heap = [make_heap_entry([(size, [item])], item) for item, size in enumerate(sizes)]
    heap.append(
        make_heap_entry([(load, [~shard]) for shard, load in enumerate(loads)], -1)
    )
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        n_empty = n_shards - len(first)
        for offset, (total, members) in enumerate(second[n_empty:], 1):
            shorter, longer = sorted((members, first[-offset][1]), key=len)
            longer.extend(shorter)
            first[-offset] = first[-offset][0] + total, longer
        heapq.heappush(heap, make_heap_entry(first + second[:n_empty], tiebreaker))

    shards = np.zeros(len(sizes), np.int32)
    for _, members in heap[0][2]:
        shards[[item for item in members if item >= 0]] = ~min(members)
    return shards


def _assign_groups_to_shards(
    groups: DataFrame, n_shards: int, groups_per_task: int
) -> DataFrame:
    """Return (group, bytes, shard), balancing each hash-partitioned chunk of groups independently.

    A chunk cannot compensate for a group larger than the chunk itself. Heavy groups (fewer than
    1/16 of all groups) are therefore assigned first, recursively, and each chunk then balances
    against its proportional share of the resulting shard loads.
    """
    n_groups, n_bytes = groups.agg(
        F.count("*"), F.coalesce(F.sum("bytes"), F.lit(0))
    ).first()
    n_chunks = max(1, math.ceil(n_groups / groups_per_task))
    heavy_groups, loads = None, np.zeros(n_shards)
    if n_chunks > 1:
        is_heavy = F.col("bytes") > _HEAVY_GROUP_FACTOR * n_bytes / n_groups
        heavy_groups = materialize_to_parquet(
            _assign_groups_to_shards(
                groups.filter(is_heavy), n_shards, groups_per_task
            ),
            "heavy-groups",
        )
        for shard, load in heavy_groups.groupBy("shard").agg(F.sum("bytes")).collect():
            loads[shard] = load
        groups = groups.filter(~is_heavy)

    def balance_chunk(chunk: pa.Table) -> pa.Table:
        chunk = chunk.select(["group", "bytes"]).sort_by("group")
        sizes = chunk["bytes"].to_pylist()
        fraction = sum(sizes) / (n_bytes - loads.sum())
        return chunk.append_column(
            "shard", [largest_differencing(sizes, (fraction * loads).tolist())]
        )

    chunks = groups.withColumn("chunk", F.pmod("group", F.lit(n_chunks))).groupBy(
        "chunk"
    )
    assigned = chunks.applyInArrow(balance_chunk, "group long, bytes long, shard int")
    return assigned if heavy_groups is None else assigned.union(heavy_groups)
