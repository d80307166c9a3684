"""Tests for BM25 lexical search against a brute-force reference."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tastemesh.llm import lexical_search, postings
from tastemesh.llm.lexical_search import LexicalIndex
from tastemesh.sources.tables import arrow_schema
from tests.llm import corpus

# Synthetic queries.
ITEMS = [
    (1, corpus.generate_text(1, 60)),
    (2, corpus.generate_text(2, 30).upper()),
    (3, "w1 w1 w2, w3!"),
    (4, "AGAIN again_again"),
    (5, "İstanbul ΟΔΟΣ οδος 漢字 2024 see…"),
    (6, "nowhere to be found"),
    (7, None),
    (8, "?!"),
    *[(9, "w17 coda")] * 2,
    (9, "w17 words"),
    (None, "one w400"),
    (2**62, "x" * 20_000),
]


def terms(text: str | None) -> Counter:
    return Counter(re.findall("[a-z0-9\x80-\U0010ffff]+", corpus.lower(text)))


def brute_force_top_k(texts, items, k=10, k1=8, b=75) -> list[tuple]:
    documents = [(doc_id, tfs) for doc_id, text in texts if (tfs := terms(text))]
    n = len(documents)
    total_terms = sum(tfs.total() for _, tfs in documents)
    doc_freqs = Counter(term for _, tfs in documents for term in tfs)
    query_terms, rows = defaultdict(Counter), []
    for item_id, text in set(items):
        query_terms[item_id] += terms(text)
    for item_id, query in query_terms.items():
        idf = {
            t: math.floor(1000 * math.log((2 * n + 2) / (2 * doc_freqs[t] + 1)))
            for t in query
        }
        hits = []
        for doc_id, tfs in documents:
            length_norm = 100 - b + b * tfs.total() * n // total_terms
            matched = [t for t in query.elements() if t in tfs]
            score = sum(
                idf[t] * (10**9 * tfs[t] // (1000 * tfs[t] + k1 * length_norm))
                for t in matched
            )
            hits += [(-score, doc_id is None, doc_id)] * (score > 0)
        rows += [
            (item_id, rank, hit[2], -hit[0])
            for rank, hit in enumerate(sorted(hits)[:k], 1)
        ]
    return corpus.sort_rows(rows)


def create_items_df(spark, items):
    conflicting_columns = dict.fromkeys(
        ("term", "weight", "count", "doc_id", "block"), F.lit("extra")
    )
    return corpus.table(spark, items, "item_id long, text string").withColumns(
        conflicting_columns
    )


@pytest.fixture(scope="module")
def index(odd):
    return LexicalIndex(odd, segment_bytes=2_000)


@pytest.mark.parametrize("settings", [(10, 8, 75), (2, 12, 100), (100, 0, 0)])
def test_edge_case_rankings_match_brute_force(spark, index, settings):
    results = index.search(create_items_df(spark, ITEMS), *settings)
    assert corpus.collect_sorted_rows(results) == brute_force_top_k(
        corpus.make_edge_case_texts(), ITEMS, *settings
    )


def test_many_query_blocks_are_joined_without_broadcast(spark, index, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERY_BLOCK_BYTES", 500)
    monkeypatch.setattr(lexical_search, "_SEGMENTS_PER_LANE", 2)
    results = index.search(create_items_df(spark, ITEMS))
    assert corpus.collect_sorted_rows(results) == brute_force_top_k(
        corpus.make_edge_case_texts(), ITEMS
    )
    plan = results._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Broadcast|Cartesian", plan)


def test_ties_between_duplicates_are_broken_by_lowest_doc_id(spark):
    ids = random.Random(0).sample(range(10_000), 900)
    texts = [
        (doc_id, "a copy" if n % 3 == 0 else f"a text {n}")
        for n, doc_id in enumerate(ids)
    ]
    index = LexicalIndex(corpus.documents(spark, texts), segment_bytes=500)
    results = (
        index.search(create_items_df(spark, [(0, "A copy")])).orderBy("rank").collect()
    )
    assert [row.doc_id for row in results] == sorted(ids[::3])[:10]


def test_later_waves_prune_hits_below_top_k_threshold(spark, monkeypatch):
    texts = [(n, corpus.generate_text(n if n % 3 else 0, 30)) for n in range(1_200)]
    texts += [(None, texts[0][1]), *texts[:9]]
    items = [(n or None, corpus.generate_text(n, 12)) for n in range(8)] + [
        (8, "nowhere")
    ]
    index = LexicalIndex(corpus.documents(spark, texts), segment_bytes=400)
    original_stack, waves = lexical_search.stack, []

    def stack_spy(dfs):
        if dfs[0].columns == ["item_id", "doc_id", "score"]:
            waves.append([df.collect() for df in dfs])
        return original_stack(dfs)

    monkeypatch.setattr(lexical_search, "stack", stack_spy)
    results = index.search(create_items_df(spark, items))
    assert corpus.collect_sorted_rows(results) == brute_force_top_k(texts, items)
    hits, previous_hits = waves[-1]
    thresholds = {hit.item_id: hit.score for hit in previous_hits if hit.rank == 10}
    assert (
        len(waves) > 2
        and hits
        and all(hit.score >= thresholds[hit.item_id] for hit in hits)
    )


def test_collector_keeps_only_hits_that_outrank_initial_threshold():
    collector = postings.TopKCollector(3, score=50, doc_id=7)
    for hit in (49, 1), (50, 7), (50, 8), (50, None), (50, 6), (51, None):
        collector.offer(*hit)
    assert collector.floor == 50 and set(collector.entries()) == {(6, 50), (None, 51)}


def test_term_in_every_document_has_zero_weight(spark):
    texts = [(doc_id, "same") for doc_id in range(600)]
    index = LexicalIndex(corpus.documents(spark, texts))
    assert index.search(create_items_df(spark, [(0, "same")])).isEmpty()


def test_empty_inputs_return_no_rows(spark, index, nothing):
    assert index.search(create_items_df(spark, [])).isEmpty()
    assert LexicalIndex(nothing).search(create_items_df(spark, ITEMS)).isEmpty()


@pytest.mark.parametrize(
    "share, visited", [(0, 1), (postings.LONG_LIST_SHARE, 0.3), (1, 0.01)]
)
def test_segment_search_is_exact_and_skips_most_documents(
    spark, monkeypatch, share, visited
):
    monkeypatch.setattr(postings, "LONG_LIST_SHARE", share)
    texts = [
        (doc_id, corpus.generate_text(doc_id, 20 + doc_id % 150))
        for doc_id in range(2_000)
    ]
    items = [
        (item_id, corpus.generate_text(9_000 + item_id, 25)) for item_id in range(12)
    ]
    batch = pa.record_batch(list(zip(*texts, strict=True)), ["doc_id", "text"])
    row = pa.record_batch(
        postings.build_index_segment(batch),
        schema=arrow_schema(postings.SEGMENT_SCHEMA),
    )
    row = row.to_struct_array()[0]
    lengths, doc_freqs, vocabulary = (
        row[name].values for name in ("lengths", "dfs", "terms")
    )
    length_norms = 8 * (
        25 + 75 * lengths.to_numpy() * len(texts) // row["n_terms"].as_py()
    )
    idf = (1000 * np.log((2 * len(texts) + 2) / (2 * doc_freqs.to_numpy() + 1))).astype(
        int
    )
    segment = postings.SegmentReader(row, vocabulary, length_norms)
    results = set()
    term_to_id = {term: term_id for term_id, term in enumerate(vocabulary.to_pylist())}
    for item_id, text in items:
        occurrences = [
            term_to_id[term] for term in terms(text).elements() if term in term_to_id
        ]
        term_ids, counts = np.unique(occurrences, return_counts=True)
        segment.search(
            term_ids, idf[term_ids] * counts, collector := postings.TopKCollector(10)
        )
        results |= {(item_id, *hit) for hit in collector.entries()}
    assert results == {
        (i, d, score) for i, _, d, score in brute_force_top_k(texts, items)
    }
    assert segment.n_visited < visited * len(texts) * len(items)
