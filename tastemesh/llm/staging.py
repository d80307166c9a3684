"""Shared operator helpers for materializing intermediate tables and computing prefix sums."""

from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tastemesh.llm.words import BLOCK_BYTES
from tastemesh.operators.keyed import broadcast_if_small
from tastemesh.operators.numbering import number_rows_by_partition
from tastemesh.sources.workspace import new_scratch_path

HASH_BUCKET_BITS = 12

# Recommended session config for corpus jobs. Arrow batches sent to Python hold one block of text
# instead of sixteen, and shuffle files are deleted when an action ends, not at garbage collection.
SESSION_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(BLOCK_BYTES),
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


class _SessionConfRefCounts(Counter):
    """Reference counts of temporarily applied settings, keyed by (session, config key)."""

    def __init__(self):
        super().__init__()
        self.lock = Lock()

    def __reduce__(self):
        # Classes are pickled for executors along with every global their methods reference, and
        # a lock cannot be pickled.
        return _SessionConfRefCounts, ()


_conf_ref_counts = _SessionConfRefCounts()


@contextmanager
def lent_settings(spark: SparkSession) -> Iterator[bool]:
    """Temporarily apply any unset ``SESSION_SETTINGS`` until the last thread using them exits.

    Yields whether any were missing. Existing session settings are never overridden.
    """
    with _conf_ref_counts.lock:
        temporary_keys = [
            k
            for k in SESSION_SETTINGS
            if _conf_ref_counts[spark, k] or spark.conf.get(k, None) is None
        ]
        for key in temporary_keys:
            _conf_ref_counts[spark, key] += 1
            spark.conf.set(key, SESSION_SETTINGS[key])
    try:
        yield bool(temporary_keys)
    finally:
        with _conf_ref_counts.lock:
            for key in temporary_keys:
                _conf_ref_counts[spark, key] -= 1
                if not _conf_ref_counts[spark, key]:
                    del _conf_ref_counts[spark, key]
                    spark.conf.unset(key)


def materialize_to_parquet(
    df: DataFrame, name: str, rows_per_file: int = 0
) -> DataFrame:
    """Materialize a DataFrame as Parquet in shared scratch storage, which survives executor loss.

    Spark reads thousands of rows per batch from a file, so set ``rows_per_file`` for very large
    rows.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, name)
    with lent_settings(spark):
        df.write.options(compression="zstd", maxRecordsPerFile=rows_per_file).parquet(
            path
        )
    return spark.read.schema(df.schema).parquet(path)


def ensure_small_batches(df: DataFrame, name: str) -> DataFrame:
    """Eagerly materialize a DataFrame if the session is missing any of the ``SESSION_SETTINGS``.

    Use this when text passes through Python workers, so that it runs with those settings applied.
    """
    with lent_settings(df.sparkSession) as has_missing_settings:
        return materialize_to_parquet(df, name) if has_missing_settings else df


def with_row_position(df: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns and add each row's zero-based ``position`` in write order.

    Spark may read files in any order, so positions in a Parquet table are derived from file names
    and row counts, without shuffling the rows. Other inputs are numbered in their current order.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        rows = df.select(
            *columns, metadata["file_path"].alias("file"), metadata["row_index"]
        )
    except AnalysisException:
        rows = df.select(*columns, F.spark_partition_id().alias("file"))
        return number_rows_by_partition(rows, ["file"], "no").selectExpr(
            *columns, "no - 1 AS position"
        )
    rows = rows.toDF(*columns, "file", "row_index")
    row_counts = rows.groupBy("file").count()
    file_offsets = with_prefix_sum(
        row_counts, "start", F.col("count"), [], F.length("file"), ["file"]
    )
    rows = rows.join(
        broadcast_if_small(materialize_to_parquet(file_offsets, "file-starts")), "file"
    )
    return rows.selectExpr(*columns, "start + row_index AS position")


def hash_range_bucket(hash_col: str) -> Column:
    """Bucket a 64-bit hash by its leading bits, giving equal-width ranges that preserve order."""
    return F.shiftright(hash_col, 64 - HASH_BUCKET_BITS)


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    bucket: Column,
    order_by: Sequence,
) -> DataFrame:
    """Add the exclusive prefix sum of ``value`` within each key as ``output_col``.

    Rows are ordered by ``bucket`` and then by ``order_by``. Buckets are summed independently and
    only their totals are combined, so skewed keys are safe. The input is read twice.
    """
    df = df.withColumns({"_piece": bucket, "_value": value.cast("long")})
    bucket_totals = df.groupBy(*keys, "_piece").agg(F.sum("_value").alias("_value"))

    def sum_preceding(window: WindowSpec) -> Column:
        running_total = F.sum("_value").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return running_total - F.col("_value")

    bucket_offset = sum_preceding(Window.partitionBy(*keys).orderBy("_piece")).alias(
        "_start"
    )
    local_sum = sum_preceding(Window.partitionBy(*keys, "_piece").orderBy(*order_by))
    return (
        df.join(bucket_totals.select(*keys, "_piece", bucket_offset), [*keys, "_piece"])
        .withColumn(output_col, F.col("_start") + local_sum)
        .drop("_piece", "_value", "_start")
    )
