"""Read and write text files as DataFrames of ordered lines.

A path points to a text file, or to a directory of text files ordered by name. A path ending in
``.parquet`` is text already landed as a table: one ``line`` per row, ordered by a ``key`` column.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemesh.operators.numbering import number_rows_by_partition, with_row_number


def is_parquet_table(path: str) -> bool:
    """Return whether a path points to a Parquet table rather than text."""
    return path.rstrip("/").endswith(".parquet")


def read_lines(spark: SparkSession, path: str, key: str = "line_no") -> DataFrame:
    """Read (line_no, line) in a single scan. ``line_no`` is a sort key and may not be numeric."""
    if is_parquet_table(path):
        return (
            spark.read.schema(f"{key} long, line string")
            .parquet(path)
            .toDF("line_no", "line")
        )
    sort_key = F.struct(
        "file", "split", F.monotonically_increasing_id().alias("serial")
    )
    return _read_splits(spark, path).select(sort_key.alias("line_no"), "line")


def read_numbered_lines(
    spark: SparkSession, path: str, key: str = "line_no"
) -> DataFrame:
    """Read (line_no, line) with human-readable line numbers; a Parquet table uses its own key."""
    return (read_lines if is_parquet_table(path) else read_counted_lines)(
        spark, path, key
    )


def read_counted_lines(
    spark: SparkSession, path: str, key: str = "line_no"
) -> DataFrame:
    """Read (line_no, line), numbered consecutively from 1. Text input needs no shuffle."""
    if is_parquet_table(path):
        numbered = with_row_number(
            read_lines(spark, path, key), ["line_no"], "position"
        )
    else:
        numbered = number_rows_by_partition(
            _read_splits(spark, path), ["file", "split"], "position"
        )
    return numbered.selectExpr("position AS line_no", "line")


def write_lines(df: DataFrame, path: str) -> None:
    """Write the ``line`` column as UTF-8 text. The path must not already exist."""
    df.select("line").write.text(path)


def _read_splits(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).select(
        # Spark pads part numbers to only five digits, so six-digit parts would sort out of order.
        F.regexp_replace("_metadata.file_path", r"/part-(\d{5})-", "/part-0$1-").alias(
            "file"
        ),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias("line"),
    )
