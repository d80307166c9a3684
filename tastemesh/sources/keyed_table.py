"""A plain Parquet table with one row per key, updated by numbered batches of upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tastemesh.operators.keyed import broadcast_if_small, last_per_key
from tastemesh.sources.tables import create_small_df
from tastemesh.sources.versions import VersionedDirectory
from tastemesh.sources.workspace import checkpoint_with


class KeyedTable:
    """A copy-on-write table in which each batch writes a full new version.

    Any Parquet reader can open a version. Upserts are idempotent per batch id, so a restarted
    stream that replays its last batch neither loses nor duplicates rows.

    Args:
        schema: the table schema, as a DDL string.
        key: the primary key columns. They must not be null.
        order_by: the columns that resolve a key conflict; if empty, the incoming row wins.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        order_by: Sequence[str] = (),
    ):
        self.spark = spark
        self._folder = VersionedDirectory(spark, path)
        self._schema = schema
        self._key = list(key)
        self._order = order_by
        self._columns = StructType.fromDDL(schema).names

    def seed(self, rows: DataFrame) -> None:
        """Write the initial rows, unless the table already has a version."""
        if not self._folder.versions():
            self._folder.write_table(rows.select(self._columns), 0)

    def upsert(
        self, rows: DataFrame, batch_id: int | None = None, remove: str = "false"
    ) -> None:
        """Insert or replace rows by key. The input must have at most one row per key.

        Args:
            batch_id: a monotonically increasing id; defaults to the next version number.
            remove: a SQL predicate on incoming rows; matching keys are deleted instead.
        """
        versions = self._folder.versions()
        if batch_id is not None and batch_id <= max(versions, default=-1):
            return
        rows = rows.select(self._columns)
        if not versions:
            self._folder.write_table(rows.filter(f"NOT ({remove})"), batch_id)
            return
        existing, (rows, n_rows) = self.read(), checkpoint_with(rows, "count(*)")
        keys = broadcast_if_small(rows.select(self._key), n_rows)
        if self._order:
            candidates = existing.join(keys, self._key, "left_semi").unionByName(rows)
            rows = last_per_key(candidates, self._key, self._order)
        unchanged = existing.join(keys, self._key, "left_anti")
        self._folder.write_table(
            rows.filter(f"NOT ({remove})").unionByName(unchanged), batch_id
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest version, or the one preceding batch ``before`` to replay that batch."""
        versions = self._folder.versions().items()
        paths = [
            path for version, path in versions if before is None or version < before
        ]
        if not paths:
            return create_small_df(self.spark, [], self._schema)
        return self.spark.read.schema(self._schema).parquet(paths[-1])
