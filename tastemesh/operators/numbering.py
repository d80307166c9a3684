"""Consecutive row numbering and gap detection, without shuffling to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemesh.operators.keyed import lookup_join
from tastemesh.sources.workspace import checkpoint


def number_rows_by_partition(
    df: DataFrame, partition_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Number rows consecutively from 1, ordered by partition and then by read order.

    ``partition_cols`` identify a Spark partition or a file split. The table of partition sizes,
    which is collected and broadcast, therefore has no more rows than Spark has already listed to
    plan the scan. The input is checkpointed, since a second scan could be partitioned differently.
    """
    df = checkpoint(df.withColumn("_serial", F.monotonically_increasing_id()))
    partitions = df.groupBy(*partition_cols).agg(
        F.min("_serial").alias("first"), F.count("*").alias("size")
    )
    partitions = partitions.toArrow().sort_by(
        [(column, "ascending") for column in partition_cols]
    )
    starts = accumulate(partitions["size"].to_pylist(), initial=1)
    offsets = [
        start - first_id
        for start, first_id in zip(starts, partitions["first"].to_pylist())
    ]
    partitions = partitions.select(partition_cols).append_column(
        "_shift", pa.array(offsets, pa.int64())
    )
    return (
        df.join(
            F.broadcast(df.sparkSession.createDataFrame(partitions)),
            list(partition_cols),
        )
        .withColumn(output_col, F.col("_serial") + F.col("_shift"))
        .drop("_serial", "_shift", *partition_cols)
    )


def with_row_number(df: DataFrame, order_by: Sequence, output_col: str) -> DataFrame:
    """Number rows from 1 in the given sort order, which should have no ties."""
    sorted_df = df.orderBy(*order_by).withColumn("_partition", F.spark_partition_id())
    return number_rows_by_partition(sorted_df, ["_partition"], output_col)


def find_first_free_positions(
    keys: DataFrame, occupied: DataFrame, n: int
) -> DataFrame:
    """Return the ``n`` lowest unoccupied values of ``place`` for each key, starting from 1.

    Such a position is at most ``n`` after zero or after an occupied position, so only those
    candidates are checked. ``turn`` numbers the free positions from 1.

    Args:
        keys: a single-column DataFrame of distinct ids.
        occupied: stored or checkpointed rows with the key column and a ``place``.
    """
    (key_col,) = keys.columns
    in_range = lookup_join(occupied, occupied.groupBy(key_col).count(), key_col).filter(
        f"place <= count + {n}"
    )
    starts = in_range.select(key_col, "place").union(keys.selectExpr(key_col, "0L"))
    candidates = starts.selectExpr(
        key_col, f"posexplode(sequence(place, place + {n})) AS (gap, place)"
    )
    free_positions = (
        candidates.groupBy(key_col, "place")
        .agg(F.min("gap").alias("gap"))
        .filter("gap > 0")
    )
    rank = F.row_number().over(Window.partitionBy(key_col).orderBy("place"))
    return free_positions.select(key_col, "place", rank.alias("turn")).filter(
        F.col("turn") <= n
    )
