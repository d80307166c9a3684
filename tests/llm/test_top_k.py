"""Tests for impact-ordered top-k search against brute-force inner products."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastemesh.llm import queries
from tastemesh.llm.top_k import (
    ImpactIndex,
    ShardSearcher,
    Shard,
    quantize_embeddings,
    choose_query_block_count,
)
from tests.llm import corpus

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(embeddings, k: int, query_stride: int) -> list[tuple]:
    vectors = [
        (vec_id, [math.floor(256 * x) for x in embedding])
        for vec_id, embedding in embeddings
        if None not in (vec_id, embedding)
        and all(x is not None and math.isfinite(x) for x in embedding)
    ]
    rows = []
    for query_id, query in (row for row in vectors if row[0] % query_stride == 0):
        products = [
            (sum(a * b for a, b in zip(query, v)), i)
            for i, v in vectors
            if i != query_id
        ]
        top_hits = sorted((-min(score, 2**63 - 1), i) for score, i in products)[:k]
        rows += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(top_hits, 1)
        ]
    return corpus.sort_rows(rows)


def make_edge_case_embeddings() -> list[tuple]:
    typical = np.random.default_rng(1).normal(0, 0.3, (240, 6)).tolist()
    invalid = [None, [1.0, None], [math.nan] * 6, [math.inf] * 6]
    edge_cases = [[0.0] * 6, [], [0.5, -0.5], [0.1] * 9, [1e9] * 6, [2e9] * 6]
    rows = [
        *enumerate([*typical, *[typical[0]] * 100]),
        (None, typical[1]),
        (5, typical[5]),
        (7, typical[8]),
    ]
    return rows + [(-5 * n, vector) for n, vector in enumerate(invalid + edge_cases, 1)]


@pytest.mark.parametrize("shard_vectors, block_queries", [(10_000, 1_000), (60, 25)])
def test_edge_case_rows_match_brute_force(spark, shard_vectors, block_queries):
    embeddings = corpus.table(spark, make_edge_case_embeddings(), EMBEDDINGS_SCHEMA)
    vectors = quantize_embeddings(
        embeddings.withColumns(dict.fromkeys(["vector", "row"], F.lit("x")))
    )
    index = ImpactIndex(vectors, shard_vectors)
    results = index.search(vectors.filter("vec_id % 5 = 0"), 3, block_queries)
    assert corpus.collect_sorted_rows(results) == brute_force_top_k(
        make_edge_case_embeddings(), 3, 5
    )


@pytest.mark.parametrize("rows", [[], [(0, [])], [(0, [0.0]), (1, [0.0]), (2, [-1.0])]])
def test_handles_fewer_than_k_candidates(spark, rows):
    vectors = quantize_embeddings(corpus.table(spark, rows, EMBEDDINGS_SCHEMA))
    assert corpus.collect_sorted_rows(
        ImpactIndex(vectors).search(vectors, 5)
    ) == brute_force_top_k(rows, 5, 1)


@pytest.mark.parametrize(
    "n_queries, n_shards, copies",
    [(0, 1, 1), (1_000, 1, 4), (8_000, 8, 4), (200_000, 1_200, 25)],
)
def test_query_block_count_minimizes_index_replication(n_queries, n_shards, copies):
    assert (
        choose_query_block_count(n_queries, n_shards, n_tasks=32, block_queries=8_000)
        == copies
    )


def test_early_termination_skips_postings_and_most_rescoring():
    vectors = np.floor(32 * np.random.default_rng(2).normal(size=(4_000, 64))).astype(
        np.int64
    )
    shard = Shard.of(np.arange(len(vectors)), vectors)
    searcher = ShardSearcher(shard)
    for query_id in range(20):
        _, scores = searcher.best(vectors[query_id], query_id, 5)
        assert (
            scores.tolist()
            == sorted(np.delete(vectors @ vectors[query_id], query_id))[:-6:-1]
        )
    assert searcher.postings_read < 0.9 * 20 * len(shard.postings)
    assert searcher.rescored <= 20 * len(vectors) / 8


def test_query_matches_brute_force(spark, small_dir):
    embeddings = corpus.read_stored_rows(small_dir, "embeddings", "vec_id", "embedding")
    results = queries.nearest_embeddings(spark, small_dir)
    assert corpus.collect_sorted_rows(results) == brute_force_top_k(embeddings, 5, 50)
