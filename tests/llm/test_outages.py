"""Tests that corpus jobs return the same results after losing shuffle files and cached blocks."""

import pytest

from tastemesh.llm import queries
from tastemesh.llm.conversations import ConversationRepair
from tastemesh.sources.tables import get_table_path
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.outages import run_with_stage_retry


def repaired_turns(spark, data_dir):
    return ConversationRepair(
        spark.read.parquet(get_table_path(data_dir, "conversations")), 3
    ).turns()


@pytest.mark.parametrize(
    "job", [queries.benchmark_matches, queries.quality_scores, repaired_turns]
)
def test_results_are_unchanged_after_stage_retry(spark, small_dir, job):
    expected = collect_rows(job(spark, small_dir))
    assert expected
    assert_same_rows(
        run_with_stage_retry(spark, lambda: collect_rows(job(spark, small_dir))),
        expected,
    )
