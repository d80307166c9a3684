"""Tests for temporary session config overrides and row order in materialized tables."""

from contextlib import ExitStack

import pytest

from tastemesh.llm import staging
from tastemesh.llm.staging import (
    ensure_small_batches,
    lent_settings,
    materialize_to_parquet,
    with_row_position,
)

BATCH_BYTES, RELEASE_SHUFFLES = staging.SESSION_SETTINGS


def test_config_is_restored_when_last_context_exits_even_on_error(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(RuntimeError), ExitStack() as exit_stack:
        with lent_settings(spark):
            assert exit_stack.enter_context(lent_settings(spark))
        assert spark.conf.get(RELEASE_SHUFFLES) == "true"
        raise RuntimeError("stopped for the test")
    assert spark.conf.getAll == original_conf


def test_explicit_session_config_is_preserved_and_skips_materialization(
    spark, configure
):
    df = spark.range(3)
    assert ensure_small_batches(df, "example").inputFiles()
    configure({BATCH_BYTES: 1_234, RELEASE_SHUFFLES: False})
    with lent_settings(spark):
        assert spark.conf.get(BATCH_BYTES) == "1234"
    assert ensure_small_batches(df, "example") is df


def test_row_positions_follow_write_order_regardless_of_file_size(spark):
    source_df = spark.range(900, numPartitions=12).selectExpr(
        "id", "repeat(md5(string(id)), id) file"
    )
    for df in (
        source_df,
        materialize_to_parquet(source_df, "example", rows_per_file=40),
    ):
        numbered = with_row_position(df, "id").collect()
        assert sorted(map(tuple, numbered)) == [(i, i) for i in range(900)]
