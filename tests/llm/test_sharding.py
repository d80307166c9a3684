"""Tests for sharding: group co-location, contiguous slots and balance versus a greedy baseline."""

import zlib
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastemesh.llm import queries
from tastemesh.llm.sharding import assign_shards, largest_differencing, write_shards
from tests.llm import corpus


def check_and_get_shard_loads(documents, n_shards: int, **kwargs) -> np.ndarray:
    rows = assign_shards(
        documents, n_shards, keep=["doc_id", "text"], **kwargs
    ).collect()
    input_rows = corpus.collect_sorted_rows(documents.select("doc_id", "text"))
    assert corpus.sort_rows(tuple(row.row) for row in rows) == input_rows
    loads = np.zeros(n_shards)
    slots_by_shard = defaultdict(list)
    shard_by_text = {}
    for (_, text), size, shard, slot in rows:
        assert size == len((text or "").encode()) + 16
        assert shard_by_text.setdefault(text or "", shard) == shard
        loads[shard] += size
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return np.sort(loads)


def test_differencing_matches_known_partitions():
    sizes = [8, 7, 6, 5, 4]
    assert sorted(np.bincount(largest_differencing(sizes, [0, 0]), sizes)) == [14, 16]
    assert sorted(np.bincount(largest_differencing(sizes, [0, 0, 0]), sizes)) == [
        8,
        11,
        11,
    ]
    assert largest_differencing([3, 1], [5, 0, 2]).tolist() == [1, 2]


@pytest.mark.parametrize("n_shards", [2, 3, 7])
def test_differencing_matches_reference_implementation(n_shards):
    rng = np.random.default_rng(n_shards)
    for n_items in (1, 2, 5, 40, 200):
        sizes = rng.integers(1, 10**12, n_items).tolist()
        partitions = [[size] + [0] * (n_shards - 1) for size in sizes]
        while len(partitions) > 1:
            *partitions, a, b = sorted(partitions, key=np.ptp)
            partitions.append(
                [x + y for x, y in zip(sorted(a), sorted(b, reverse=True))]
            )
        loads = np.bincount(
            largest_differencing(sizes, [0] * n_shards), sizes, n_shards
        )
        assert sorted(loads) == sorted(partitions[0])


@pytest.mark.parametrize("n_shards", [2, 3])
def test_differencing_stays_within_approximation_bound(n_shards):
    all_assignments = np.eye(n_shards)[list(product(range(n_shards), repeat=8))]
    ratios = []
    for sizes in np.random.default_rng(5).integers(1, 1_000, (60, 8)):
        max_load = np.bincount(
            largest_differencing(sizes.tolist(), [0] * n_shards), sizes
        ).max()
        ratios.append(max_load / (sizes @ all_assignments).max(axis=1).min())
    assert (
        1 == min(ratios)
        and max(ratios) <= 4 / 3 - 1 / (3 * n_shards)
        and np.mean(ratios) < 1.02
    )


def test_differencing_balances_better_than_greedy_assignment():
    sizes = np.random.default_rng(1).integers(10**5, 10**6, 300).tolist()
    greedy_loads = np.zeros(4)
    for size in sorted(sizes, reverse=True):
        greedy_loads[greedy_loads.argmin()] += size
    assert (
        np.ptp(np.bincount(largest_differencing(sizes, [0] * 4), sizes))
        < np.ptp(greedy_loads) / 10
    )


@pytest.mark.parametrize("n_shards", [1, 4, 200])
def test_every_edge_case_row_is_assigned_a_slot(odd, n_shards):
    check_and_get_shard_loads(odd, n_shards, groups_per_shard=5)


def test_empty_input_produces_no_shards(nothing):
    assert not check_and_get_shard_loads(nothing, 3).any()


@pytest.mark.parametrize("copies, overfilled", [(400, 0), (1_500, 1)])
def test_chunks_balance_shards_despite_skewed_group(spark, copies, overfilled):
    texts = [f"{n}{'x' * (n * 37 % 400)}" for n in range(3_000)] + ["y" * 200] * copies
    loads = check_and_get_shard_loads(
        corpus.documents(spark, list(enumerate(texts))), 5, groups_per_shard=100
    )
    balanced_loads = loads[: len(loads) - overfilled]
    assert np.ptp(balanced_loads) < 0.002 * balanced_loads.mean()
    assert not overfilled or loads[-1] == copies * 216


def test_write_shards_preserves_rows_and_colocates_groups(spark, odd, tmp_path):
    write_shards(odd, 3, str(tmp_path / "shards"), group=F.col("source"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert corpus.collect_sorted_rows(
        written.select("row.*")
    ) == corpus.collect_sorted_rows(odd)
    assignments = written.select("row.source", "shard").distinct().collect()
    assert len(assignments) == len(dict(assignments)) and set(
        dict(assignments).values()
    ) == {0, 1, 2}


def test_query_balances_forty_shards(spark, medium_dir):
    texts = dict(corpus.read_stored_rows(medium_dir, "documents", "doc_id", "text"))
    rows = queries.balanced_shards(spark, medium_dir).collect()
    checksums = {doc_id: zlib.crc32(text.encode()) for doc_id, text in texts.items()}
    assert {row.doc_id: row.text_crc32 for row in rows} == checksums
    assert {(row.law, row.grown_shard) for row in rows} == {("bytes", None)}
    loads = np.bincount([row.shard for row in rows], [row.size for row in rows])
    assert len(loads) == 40 and np.ptp(loads) < 0.005 * loads.mean()
