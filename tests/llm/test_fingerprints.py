"""Tests for scaled MinHash sketches against exact shingle sets."""

from functools import reduce

import pytest
import xxhash
from pyspark.sql import functions as F

from tastemesh.llm import fingerprints
from tests.llm import corpus


def shingles(text: str | None) -> set[tuple]:
    words = corpus.split((text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def compute_reference_sketch(
    text: str | None, fraction: float = fingerprints.SAMPLE_FRACTION
) -> list[int]:
    def hash_word(seed: int, word: str) -> int:
        return xxhash.xxh64_intdigest(word.encode(), seed)

    hashes = {reduce(hash_word, shingle, 42) >> 1 for shingle in shingles(text)}
    return sorted(value for value in hashes if value < fraction * 2**63)


def compare_fingerprints(spark, text_a: str | None, text_b: str | None, **settings):
    a, b = (
        fingerprints.fingerprint(F.col(name), **settings).alias(name) for name in "ab"
    )
    pair_df = corpus.table(spark, [(text_a, text_b)], "a string, b string").select(a, b)
    return pair_df.select(
        fingerprints.containment(pair_df.a, pair_df.b).alias("a_in_b"),
        fingerprints.containment(pair_df.b, pair_df.a).alias("b_in_a"),
        fingerprints.resemblance(pair_df.a, pair_df.b).alias("resemblance"),
        fingerprints.merge(pair_df.a, pair_df.b).alias("merged"),
        (
            fingerprints.fingerprint_to_hex(pair_df.a)
            == fingerprints.fingerprint_to_hex(pair_df.b)
        ).alias("same_text"),
    ).first()


@pytest.mark.parametrize("settings", [{}, {"fraction": 1 / 8}])
def test_sketches_keep_exactly_the_hashes_below_threshold_on_edge_cases(
    odd, nothing, settings
):
    result_df = fingerprints.fingerprint_documents(odd, **settings)
    expected = [
        (doc_id, compute_reference_sketch(text, **settings))
        for doc_id, text in corpus.make_edge_case_texts()
    ]
    hashes_df = result_df.select("doc_id", "fingerprint.hashes")
    assert corpus.collect_sorted_rows(hashes_df) == corpus.sort_rows(expected)
    assert not corpus.uses_python_udf(result_df)
    assert fingerprints.fingerprint_documents(nothing).isEmpty()


def test_short_text_similarity_is_exact_without_sampling(spark):
    texts = [" ".join(f"t{n}w{i}" for i in range(n)) for n in range(5, 25)]
    pairs = [
        (text, f"{text[:prefix_len]} and more")
        for text in texts
        for prefix_len in (30, None)
    ]
    a, b = (fingerprints.fingerprint(F.col(name), fraction=1) for name in "ab")
    similarity_cols = fingerprints.containment(a, b), fingerprints.resemblance(a, b)
    rows = (
        corpus.table(spark, pairs, "a string, b string")
        .select("a", "b", *similarity_cols)
        .collect()
    )
    assert len(rows) == len(pairs)
    for row in rows:
        shingles_a, shingles_b = shingles(row.a), shingles(row.b)
        assert row[2:] == tuple(
            len(shingles_a & shingles_b) / len(base_set)
            for base_set in (shingles_a, shingles_a | shingles_b)
        )


@pytest.mark.parametrize("settings", [{}, {"fraction": 1 / 8}])
def test_containment_detects_short_text_inside_long_text(spark, settings):
    short_text = corpus.generate_text(1, 150)
    result = compare_fingerprints(
        spark, short_text, f"{corpus.generate_text(2, 30_000)} {short_text}", **settings
    )
    assert result.a_in_b == 1 and 0 < result.b_in_a == result.resemblance < 0.02


@pytest.mark.parametrize("fraction, error", [(1, 1e-12), (1 / 4, 0.04), (1 / 8, 0.06)])
def test_similarity_estimates_are_close_to_exact_values(spark, fraction, error):
    shared_text = corpus.generate_text(1, 2_000)
    texts = (
        f"{shared_text} {corpus.generate_text(2, 2_000)}",
        f"{corpus.generate_text(3, 6_000)} {shared_text}",
    )
    (a, b), result = map(shingles, texts), compare_fingerprints(
        spark, *texts, fraction=fraction
    )
    exact = [len(a & b) / len(base_set) for base_set in (a, b, a | b)]
    assert list(result[:3]) == pytest.approx(exact, abs=error)
    assert result.merged.hashes == sorted(
        {h for text in texts for h in compute_reference_sketch(text, fraction)}
    )


@pytest.mark.parametrize(
    "a, b, equal", [(None, " ", True), ("A", "a\n", True), ("a", "", False)]
)
def test_empty_sketches_match_only_if_normalised_texts_are_equal(spark, a, b, equal):
    result = compare_fingerprints(spark, a, b, fraction=1e-9)
    assert result[:3] == (equal,) * 3 and result.same_text == equal


def compute_reference_containment(part: str, whole: str) -> float:
    part_hashes = set(compute_reference_sketch(part))
    whole_hashes = set(compute_reference_sketch(whole))
    tokens_equal = corpus.split(part.lower()) == corpus.split(whole.lower())
    return (
        len(part_hashes & whole_hashes) / len(part_hashes)
        if part_hashes
        else float(tokens_equal)
    )


@pytest.mark.parametrize("range_bytes", [fingerprints.RANGE_BYTES, 9_000])
def test_containment_in_next_and_edited_text_matches_reference(
    odd, nothing, range_bytes
):
    def sort_key(row: tuple) -> tuple:
        digest = xxhash.xxh64_digest(row[1].encode(), 42)
        return row[0] is None, row[0] or 0, int.from_bytes(digest, signed=True)

    texts = sorted(
        ((i, text or "") for i, text in corpus.make_edge_case_texts()), key=sort_key
    )
    expected = []
    for (doc_id, text), (_, next_text) in zip(
        texts, texts[1:] + texts[:1], strict=True
    ):
        containments = compute_reference_containment(
            text, next_text
        ), compute_reference_containment(text, text[:150] + next_text)
        expected.append((doc_id, text, next_text, *containments))
    with_next_df = fingerprints.with_next_document(odd, range_bytes)
    edited_df = with_next_df.withColumn(
        "edited_text", F.expr("concat(left(text, 150), next_text)")
    )
    result_df = fingerprints.compare_with_edits(edited_df)
    result_df = result_df.select(
        "doc_id", "text", "next_text", "near_next", "near_edited"
    )
    assert corpus.collect_sorted_rows(result_df) == corpus.sort_rows(
        expected
    ) and not corpus.uses_python_udf(result_df)
    assert fingerprints.with_next_document(nothing).isEmpty()
