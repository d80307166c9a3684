"""Batch and streaming readers for the Parquet tables in a data directory, with fixed schemas."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "ratings": (
        "user_id long, movie_id long, rating double, rated_at timestamp, received_at timestamp"
    ),
    "movies": "entry_no long, movie_id long, title string, genres string",
    "rating_changes": (
        "change_id long, user_id long, movie_id long, rating double, is_delete boolean, "
        "changed_at timestamp"
    ),
    "score_requests": "request_id long, user_id long, movie_id long, requested_at timestamp",
    "user_vectors": "user_id long, features array<double>",
    "movie_vectors": "movie_id long, features array<double>",
    "rating_lines": "line_no long, line string",
    "movie_lines": "line_no long, line string",
    "matrix_lines": "line_offset long, line string",
    "panel_ratings": "user_id long, movie_id long, rating double, rated_at timestamp",
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table as a batch DataFrame."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a table's files as they arrive, oldest first."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a directory unless the path is a glob pattern.
    return reader.parquet(get_table_path(data_dir, f"{{{table_name}}}"))


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few already aggregated rows on the driver."""
    pa_schema = arrow_schema(schema)
    records = [dict(zip(pa_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa_schema)).coalesce(1)
