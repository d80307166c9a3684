"""Tests that corpus queries with a SQL equivalent match its results in DuckDB."""

import duckdb
import pytest

from tastemesh.llm import queries, queries_sql
from tastemesh.sources.tables import get_table_path
from tests.support.compare import assert_same_rows

SQL_BY_QUERY = {
    queries.repeated_passages: queries_sql.REPEATED_WORDS,
    queries.nearest_embeddings: queries_sql.HIGHEST_INNER_PRODUCTS,
    queries.benchmark_matches: queries_sql.BEST_MATCHES,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, medium_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{get_table_path(medium_dir, name)}'"
            )
        expected = connection.sql(SQL_BY_QUERY[query]).to_arrow_table()
    result = query(spark, medium_dir).toArrow()
    assert (result.column_names, result.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(result, expected)
