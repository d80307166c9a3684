"""Tests for line ordering, versioned directories, keyed tables and the shared directory."""

from unittest.mock import MagicMock

import pytest

from tastemesh.operators.numbering import with_row_number
from tastemesh.sources.keyed_table import KeyedTable
from tastemesh.sources.tables import create_small_df
from tastemesh.sources.text import read_counted_lines, read_lines
from tastemesh.sources.versions import VersionedDirectory
from tastemesh.sources.workspace import new_scratch_path, get_shared_dir
from tests.support.compare import assert_same_rows


def test_line_order_is_preserved_across_splits_and_files(spark, tmp_path, configure):
    configure(
        {"spark.sql.files.maxPartitionBytes": 300, "spark.sql.files.openCostInBytes": 1}
    )
    lines = [str(i) * (i % 7) for i in range(400)]
    for part, chunk in {
        "00002": lines[:30],
        "99999": lines[30:300],
        "100000": lines[300:],
    }.items():
        (tmp_path / f"part-{part}-a.txt").write_text(
            "".join(f"{line}\r\n" for line in chunk)
        )
    assert_same_rows(read_counted_lines(spark, str(tmp_path)), enumerate(lines, 1))
    ordered = read_lines(spark, str(tmp_path)).orderBy("line_no")
    assert [row.line for row in ordered.collect()] == lines


def test_row_numbers_are_consecutive_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    numbered = with_row_number(
        spark.range(3_000, 0, -3).repartition(5), ["id"], "position"
    )
    assert_same_rows(numbered, [(3 * i, i) for i in range(1, 1_001)])


def test_uncommitted_version_is_not_visible(spark, tmp_path):
    directory = VersionedDirectory(spark, tmp_path / "new")
    directory.write_table(spark.range(1))
    with pytest.raises(RuntimeError), directory.writing() as path:
        spark.range(2).write.parquet(path)
        raise RuntimeError("stopped for the test")
    assert directory.read_table().count() == 1
    directory.write_table(spark.range(3))
    assert (list(directory.versions()), directory.read_table().count()) == ([1, 2], 3)


def test_upserts_are_idempotent_on_batch_replay(spark, tmp_path):
    schema = "key long, value long"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"])
    expected = {0: 0}
    assert table.read().isEmpty()
    table.seed(create_small_df(spark, expected.items(), schema))
    for batch_id in range(1, 7):
        previous_state = dict(expected)
        updates = {batch_id % 3: -batch_id, 10 + batch_id: batch_id}
        table.upsert(create_small_df(spark, updates.items(), schema), batch_id)
        table.upsert(create_small_df(spark, [(0, 99)], schema), batch_id)
        table.seed(create_small_df(spark, [(0, 99)], schema))
        expected |= updates
        assert_same_rows(table.read(), expected.items())
        assert_same_rows(table.read(before=batch_id), previous_state.items())
    latest_path = VersionedDirectory(spark, tmp_path).latest()
    assert_same_rows(spark.read.parquet(latest_path), expected.items())


def test_upsert_ignores_stale_updates_and_applies_deletes(spark, tmp_path):
    schema = "key long, at long, gone boolean"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], ["at"])
    table.seed(create_small_df(spark, [(key, 5, False) for key in range(4)], schema))
    updates = [
        (0, 4, False),
        (1, 6, False),
        (2, 6, True),
        (4, None, False),
        (5, 1, True),
    ]
    table.upsert(create_small_df(spark, updates, schema), remove="gone")
    assert_same_rows(table.read().drop("gone"), [(0, 5), (1, 6), (3, 5), (4, None)])


def test_scratch_paths_are_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "example")


def test_cluster_requires_configured_checkpoint_dir():
    session = MagicMock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(session)
    session.conf.get.return_value = "hdfs:///shared"
    get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")
