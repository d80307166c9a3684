"""Tests that each pipeline stage transforms its input correctly and handles edge cases."""

from collections import Counter
from itertools import pairwise

import pytest

import corpus_pipeline
from tastemesh.llm import mixing, queries
from tastemesh.llm.staging import materialize_to_parquet
from tests.llm import corpus


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(
    spark, odd, nothing, small_dir, name, stage
):
    result = stage(spark, odd, small_dir)
    rows = result.collect()
    if stage is corpus_pipeline.encode:
        assert Counter(row.doc_id for row in rows) == Counter(
            i for i, _ in corpus.make_edge_case_texts()
        )
    else:
        assert result.dtypes == odd.dtypes
        assert rows and {(row.doc_id, row.text) for row in rows} <= set(
            corpus.make_edge_case_texts()
        )
    assert stage(spark, nothing, small_dir).isEmpty()


def test_each_stage_consumes_previous_stage_output(spark, medium_dir, monkeypatch):
    monkeypatch.setattr(mixing, "_TASK_TOKENS", 50_000)
    original_conf = spark.conf.getAll
    stage_dfs = [queries.read_documents(spark, medium_dir)]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            materialize_to_parquet(stage(spark, stage_dfs[-1], medium_dir), name)
        )
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[1:-1])
    raw, non_toxic, deduplicated, redacted, mixed, encoded = (
        df.collect() for df in stage_dfs
    )

    accepted = (
        queries.toxicity_scores(spark, medium_dir).filter("predicted = 0").collect()
    )
    assert {row.doc_id for row in non_toxic} == {row.doc_id for row in accepted}
    assert set(deduplicated) < set(non_toxic) < set(raw)
    assert len({row.text for row in deduplicated}) == len(deduplicated) == len(redacted)
    changed = set(redacted) - set(deduplicated)
    assert changed and all(
        "[REDACTED]" in r.text and r.n_chars == len(r.text) for r in changed
    )
    assert set(mixed) < set(redacted) and max(Counter(mixed).values()) == 2
    input_tokens, mixed_tokens = (
        sum(len(corpus.split(r.text)) for r in rows) for rows in (redacted, mixed)
    )
    assert mixed_tokens == pytest.approx(1.5 * input_tokens, rel=0.02)
    assert Counter(row.doc_id for row in encoded) == Counter(
        row.doc_id for row in mixed
    )
    assert corpus.collect_sorted_rows(
        corpus_pipeline.run(spark, medium_dir)
    ) == corpus.collect_sorted_rows(stage_dfs[-1])
    assert spark.conf.getAll == original_conf

    documents = {
        row.doc_id: (row.source, len(corpus.split(row.text))) for row in redacted
    }
    assert sorted(row.position for row in encoded) == list(range(len(mixed)))
    ordered_ids = [row.doc_id for row in sorted(encoded, key=lambda row: row.position)]
    assert sum(a == b for a, b in pairwise(ordered_ids)) < 0.01 * len(ordered_ids)
    targets = dict(
        queries.build_standard_mix(stage_dfs[3])
        .sources.select("source", "target")
        .collect()
    )
    # A source can exceed its expected token count by one document plus a few blocks.
    tolerance, token_counts = Counter(), Counter()
    for source, size in documents.values():
        tolerance[source] = max(tolerance[source], size + 3 * mixing.BLOCK_TOKENS)
    for source, size in map(documents.get, ordered_ids):
        token_counts[source] += size
        for name, target in targets.items():
            expected = target * token_counts.total() / mixed_tokens
            share = target / mixed_tokens
            assert abs(token_counts[name] - expected) <= tolerance[name] + share * max(
                tolerance.values()
            )
