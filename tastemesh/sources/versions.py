"""Versioned outputs with atomic commits.

Every write goes to a new numbered subdirectory and ends with a commit marker. Readers use the
latest committed version, so an interrupted job leaves the previous output in place. Nothing is
renamed or deleted, which suits object stores; old versions are left to the retention policy.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tastemesh.parallel import run_concurrently

_COMMIT_MARKER = "_COMPLETE"
_NOTES = "_NOTES.json"


class VersionedDirectory:
    """A directory of numbered versions. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def versions(self) -> dict[int, str]:
        """Map each committed version number to its directory, oldest first."""
        markers = (
            self._files.globStatus(self._path(f"{self.root}/v[0-9]*/{_COMMIT_MARKER}"))
            or []
        )
        names = sorted(marker.getPath().getParent().getName() for marker in markers)
        return {
            int(name[1:].partition("-")[0]): f"{self.root}/{name}" for name in names
        }

    def latest(self) -> str:
        """Return the directory of the latest committed version."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"no complete version in {self.root}")
        return versions[max(versions)]

    def notes(self, version_dir: str) -> dict:
        """Return the metadata stored with a version, or an empty dict if there is none."""
        path = self._path(f"{version_dir}/{_NOTES}")
        if not self._files.exists(path):
            return {}
        with closing(self._files.open(path)) as file:
            return json.loads(file.readAllBytes())

    @contextmanager
    def writing(
        self,
        version: int | None = None,
        attempt: str | None = None,
        notes: dict | None = None,
    ) -> Iterator[str]:
        """Yield a version directory to write to, and commit it unless the block raises.

        Args:
            version: the version number; defaults to the next one.
            attempt: a stable id that lets a restarted job find its uncommitted directory.
            notes: metadata to store with the version, serialised when the block exits.
        """
        if version is None:
            version = max(self.versions(), default=0) + 1
        version_dir = f"{self.root}/v{version:010d}-{attempt or uuid.uuid4().hex[:12]}"
        yield version_dir
        if notes is not None:
            with closing(
                self._files.create(self._path(f"{version_dir}/{_NOTES}"), True)
            ) as file:
                file.write(json.dumps(notes).encode())
        self._files.create(self._path(f"{version_dir}/{_COMMIT_MARKER}"), False).close()

    def write_table(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Write rows as a new version and read them back."""
        with self.writing(version) as version_dir:
            return write_table(rows, version_dir)

    def write_tables(
        self,
        tables: dict[str, DataFrame],
        version: int | None = None,
        notes: dict | None = None,
    ) -> dict[str, DataFrame]:
        """Write several named tables as a single new version and read them back."""
        with self.writing(version, notes=notes) as version_dir:
            writes = [
                partial(write_table, tables[name], f"{version_dir}/{name}")
                for name in tables
            ]
            return dict(zip(tables, run_concurrently(self.spark, *writes)))

    def read_table(self) -> DataFrame:
        """Read the latest committed version as a DataFrame."""
        return self.spark.read.parquet(self.latest())


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write a Parquet table and read it back. The path must not already exist."""
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)
