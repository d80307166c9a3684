"""Tests for source mixing: targets match a reference and sources are interleaved evenly."""

from collections import Counter, defaultdict
from itertools import accumulate, cycle

import pytest

from tastemesh.llm import mixing, queries
from tastemesh.llm.mixing import mix_sources, build_source_schedule
from tests.llm import corpus


def compute_reference_targets(sizes: dict) -> dict:
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s)), cycle((5, 2, 1))))
    budget, capped = 1.5 * sum(sizes.values()), {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining = budget - sum(capped.values())
        shares = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        over_cap = {
            source: 2 * sizes[source]
            for source in uncapped
            if shares[source] > 2 * sizes[source]
        }
        if not over_cap:
            return capped | shares
        capped |= over_cap


def assert_meets_targets(usage, documents):
    """Check ``usage`` against reference targets for (doc_id, text, source) ``documents``."""
    rows = usage.collect()
    sizes = Counter()
    sampled_tokens = Counter()
    expected = [
        (doc_id, len(corpus.split(text)), source) for doc_id, text, source in documents
    ]
    assert corpus.sort_rows(
        (r.doc_id, r.size, r.source) for r in rows
    ) == corpus.sort_rows(expected)
    for row in rows:
        sizes[row.source] += row.size
        sampled_tokens[row.source] += row.taken
    targets = compute_reference_targets(sizes)
    for row in rows:
        assert row.source_size == sizes[row.source] and 0 <= row.taken <= 2 * row.size
        assert row.target == pytest.approx(targets[row.source])
        assert abs(sampled_tokens[row.source] - row.target) <= 0.5


def test_edge_case_rows_meet_targets(odd, nothing):
    documents = odd.select("doc_id", "text", "source").collect()
    assert_meets_targets(queries.build_standard_mix(odd).usage(), documents)
    assert queries.build_standard_mix(nothing).usage().isEmpty()


def test_blank_corpus_has_zero_targets_and_usage(spark):
    usage = queries.build_standard_mix(
        corpus.documents(spark, [(1, None), (2, "  ")])
    ).usage()
    assert corpus.collect_sorted_rows(usage.select("doc_id", "target", "taken")) == [
        (1, 0.0, 0),
        (2, 0.0, 0),
    ]


def test_query_meets_targets_regardless_of_partitioning(spark, small_dir):
    usage = queries.source_mix(spark, small_dir)
    documents = corpus.read_stored_rows(
        small_dir, "documents", "doc_id", "text", "source"
    )
    assert_meets_targets(usage, documents)
    repartitioned_usage = queries.build_standard_mix(
        queries.read_documents(spark, small_dir).repartition(5)
    ).usage()
    assert corpus.collect_sorted_rows(
        repartitioned_usage
    ) == corpus.collect_sorted_rows(usage)


def test_schedule_matches_van_der_corput_reference(spark):
    n_blocks = [700, 0, 3, 290, 41]
    offsets = list(accumulate(n_blocks, initial=0))
    expected, scheduled_blocks = [], Counter()
    for slot in range(2_048):
        point = sum((slot >> bit & 1) / 2 ** (bit + 1) for bit in range(11)) * 2_048
        for source in (
            s for s in range(len(n_blocks)) if offsets[s] <= point < offsets[s + 1]
        ):
            expected.append((slot, source, scheduled_blocks[source]))
            scheduled_blocks[source] += 1
    rows = [(source, n, offsets[source]) for source, n in enumerate(n_blocks)]
    sources = corpus.table(
        spark, rows, "source_id long, n_blocks long, blocks_before long"
    )
    schedule = build_source_schedule(sources, offsets[-1]).select(
        "slot", "source_id", "block"
    )
    assert sorted(map(tuple, schedule.collect())) == expected


def test_blocks_are_full_and_every_prefix_approximates_source_weights(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "_TASK_TOKENS", 3_000)
    rows = [
        (n, corpus.generate_text(n, 5 + n % 40), "aaabcd"[n % 6]) for n in range(600)
    ]
    documents = corpus.table(spark, rows, "doc_id long, text string, source string")
    shares = {"a": 0.5, "b": 0.3, "c": 0.2, "absent": 9.0}
    weights = corpus.table(spark, list(shares.items()), "source string, weight double")
    mix = mix_sources(documents, weights, max_epochs=3, keep=["*"], block_tokens=16)
    blocks = defaultdict(list)
    for piece in (
        mix.pieces.join(mix.sources, "source_id").orderBy("slot", "position").collect()
    ):
        blocks[piece.slot].append(piece)

    block_counts = Counter()
    partial_counts = Counter()
    for n_blocks, pieces in enumerate(blocks.values(), 1):
        (source,) = {piece.source for piece in pieces}
        *positions, n_tokens = accumulate((piece.length for piece in pieces), initial=0)
        assert [piece.position for piece in pieces] == positions and n_tokens <= 16
        block_counts[source] += 1
        partial_counts[source] += n_tokens < 16
        assert all(
            abs(block_counts[name] - n_blocks * shares[name]) <= 4 for name in "abc"
        )
    assert (
        len(blocks) > 900
        and max(partial_counts.values()) <= 1
        and set(block_counts) == set("abc")
    )

    total_tokens = sum(len(corpus.split(text)) for _, text, _ in rows)
    mixed_docs = mix.whole_documents().collect()
    assert set(map(tuple, mixed_docs)) <= set(rows)
    for name in "abc":
        sampled_tokens = sum(
            len(corpus.split(row.text)) for row in mixed_docs if row.source == name
        )
        assert abs(sampled_tokens - shares[name] * total_tokens) <= 23
    token_counts = Counter()
    for row in mixed_docs:
        token_counts[row.source] += len(corpus.split(row.text))
        assert all(
            abs(token_counts[s] - shares[s] * token_counts.total()) < 110 for s in "abc"
        )
    first_pieces = mix.pieces.filter("start = 0").join(mix.documents, "row_id")
    scheduled = iter(first_pieces.orderBy("slot", "position").select("row.*").collect())
    assert all(row in scheduled for row in mixed_docs)
