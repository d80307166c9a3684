"""Every query expressible in SQL matches its DuckDB reference result."""

import pytest

from tastemesh.cli import get_builtin_queries
from tastemesh.plans import (
    recommendations,
    recommendations_sql,
    similarity,
    similarity_sql,
    streams,
    vectors,
)
from tests.support.compare import assert_matches_sql
from tests.support.tables import write_data_dir

SKEWED_USER_QUERIES = [
    recommendations.unseen_recommendations,
    recommendations.recommendation_explanations,
    recommendations.hybrid_recommendations,
]


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("empty"))


def test_neighbour_degrees_match_sql_when_lists_are_truncated(spark, medium_dir):
    degrees = similarity.neighbour_degrees(spark, medium_dir)
    assert not degrees.filter("n_eligible > n_neighbours").isEmpty()
    assert_matches_sql(degrees, medium_dir, similarity_sql.NEIGHBOUR_DEGREES)


def test_text_report_round_trips_titles(spark, data_dir):
    report = recommendations.recommendation_text_report(spark, data_dir)
    assert_matches_sql(
        report.drop("line"), data_dir, recommendations_sql.RECOMMENDATION_TEXT_REPORT
    )
    assert all(row.line.startswith(f"{row.user_id}\t[") for row in report.collect())
