"""Tests that jobs return the same results when shuffle files and cached blocks are lost mid-run."""

import pytest

from tastemesh.plans import factorisation, recommendations
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.outages import run_with_stage_retry


@pytest.mark.parametrize(
    "job",
    [recommendations.neighbour_recommender_job, factorisation.als_recommender_job],
)
def test_stage_retries_do_not_change_results(spark, built_dir, job):
    expected = collect_rows(job(spark, built_dir))
    assert expected
    assert_same_rows(
        run_with_stage_retry(spark, lambda: collect_rows(job(spark, built_dir))),
        expected,
    )
