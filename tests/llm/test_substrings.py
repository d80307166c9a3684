"""Tests for substring deduplication against a brute-force sliding-window reference."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tastemesh.llm import packets, queries
from tastemesh.llm.substrings import remove_repeated_passages, build_super_kmers
from tests.llm import corpus


def brute_force_substring_dedup(texts, window: int = 20) -> list[tuple]:
    """Remove previously seen word windows. ``texts`` must be in order of precedence."""
    seen, results = set(), {}
    for doc_id, text in dict.fromkeys(texts):
        words, removed = corpus.split(text), set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                removed.update(range(start, start + window))
            seen.add(passage)
        kept_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        results[doc_id, text] = (
            doc_id,
            len(words),
            len(removed),
            sorted(removed),
            kept_text,
        )
    return [results[row] for row in texts]


def assert_matches_brute_force(documents, **kwargs):
    ordered = documents.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text"))
    texts = list(map(tuple, ordered.select("doc_id", "text").collect()))
    rows = [
        (*row[:3], [pos for span in row.spans for pos in range(*span)], row.kept_text)
        for row in remove_repeated_passages(documents, **kwargs).collect()
    ]
    expected = brute_force_substring_dedup(texts, kwargs.get("window", 20))
    assert corpus.sort_rows(rows) == corpus.sort_rows(expected)


@pytest.mark.parametrize(
    "window, bucket_bytes", [(20, 10**7), (20, 3_000), (4, 5_000), (1, 5_000)]
)
def test_edge_case_rows_match_brute_force(odd, window, bucket_bytes):
    assert_matches_brute_force(odd, window=window, bucket_bytes=bucket_bytes)


def test_multi_hop_shuffle_preserves_all_windows(odd, several_hops):
    assert_matches_brute_force(odd, bucket_bytes=9_000)


def test_packet_count_scales_with_buckets_not_buckets_times_blocks(spark, monkeypatch):
    monkeypatch.setattr(packets, "MOST_WAYS", 4)
    texts = [(n, corpus.generate_text(n, 1_000)) for n in range(64)]
    documents = corpus.documents(spark, texts).repartition(16)
    keyed_df = documents.selectExpr("doc_id AS rank", "0L AS digest", "text")
    bucket_bytes = sum(len(text) for _, text in texts) // 16 + 1
    packet_counts = (
        build_super_kmers(keyed_df, 20, bucket_bytes).groupBy("bucket").count()
    )
    assert dict(packet_counts.collect()) == dict.fromkeys(range(16), 4)


def test_handles_empty_input_and_texts_shorter_than_window(spark, nothing):
    assert_matches_brute_force(nothing)
    assert_matches_brute_force(
        corpus.documents(spark, [(1, None), (2, "too short"), (3, "too short")])
    )


def test_only_full_window_matches_are_removed(spark):
    passage = [f"p{n}" for n in range(20)]
    texts = [
        (1, " ".join(passage)),
        (2, " ".join(["x", *passage[1:]])),
        (3, " ".join(["y", *passage, "z"])),
    ]
    result = (
        remove_repeated_passages(corpus.documents(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_removed for row in result] == [0, 0, 20] and result[
        2
    ].kept_text == "y z"


def test_shared_boilerplate_does_not_skew_buckets(spark):
    line = corpus.generate_text(0, 18)
    texts = [
        (n, f"{corpus.generate_text(n, 5)} {line} {corpus.generate_text(n + 9_000, 5)}")
        for n in range(2_000)
    ]
    documents = corpus.documents(spark, texts)
    keyed_df = documents.selectExpr("doc_id AS rank", "0L AS digest", "text")
    loads = {}
    for bucket, _, payload in (
        build_super_kmers(keyed_df, 20, 4_000).filter("texts IS NOT NULL").collect()
    ):
        loads[bucket] = loads.get(bucket, 0) + len(packets.decompress(bytes(payload)))
    assert len(loads) > 40 and max(loads.values()) < 3 * sum(loads.values()) / len(
        loads
    )
    assert_matches_brute_force(documents, bucket_bytes=4_000)


def test_shuffle_amplification_is_about_3x_for_typical_text(spark):
    texts = [(n, corpus.generate_text(n, 2_000)) for n in range(20)]
    keyed_df = corpus.documents(spark, texts).selectExpr(
        "doc_id AS rank", "0L AS digest", "text"
    )
    payloads = [
        packets.decompress(bytes(row.texts))
        for row in build_super_kmers(keyed_df, 20, 10**4).collect()
    ]
    assert sum(map(len, payloads)) < 3.5 * sum(len(text) for _, text in texts)


def test_query_matches_brute_force(spark, small_dir, small_texts):
    rows = brute_force_substring_dedup(sorted(small_texts))
    expected = [(*row[:3], sha256(row[4].encode()).hexdigest()) for row in rows]
    assert corpus.collect_sorted_rows(
        queries.repeated_passages(spark, small_dir)
    ) == corpus.sort_rows(expected)
