"""Skew-tolerant helpers for joins and per-key aggregations."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastemesh.functions.columns import ranking_key
from tastemesh.settings import Limits
from tastemesh.sources.workspace import checkpoint_with


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join to a lookup table that has one or a few rows per value of an integer join key.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small, and otherwise splits
    skewed partitions. Skew handling only applies when both sides come directly from a shuffle, so
    the key is recomputed to hide any partitioning left by an upstream aggregation.
    """
    return df.join(lookup_df.withColumn(key, F.col(key).bitwiseOR(0)), key, how)


def broadcast_if_small(lookup_df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow table if it has at most ``Limits.broadcast_keys`` rows.

    AQE would only switch to a broadcast join after also shuffling the large side. Triggers a count
    unless ``n_rows`` is given.
    """
    n_rows = lookup_df.count() if n_rows is None else n_rows
    is_small = n_rows <= Limits.of(lookup_df.sparkSession).broadcast_keys
    return F.broadcast(lookup_df) if is_small else lookup_df


def hint_join_if_small(lookup_df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Like ``broadcast_if_small``, but fall back to a shuffle hash join if each partition is small.

    Use this for joins with very many or wide rows, which a sort-merge join would sort and spill.
    """
    spark = lookup_df.sparkSession
    n_rows = lookup_df.count() if n_rows is None else n_rows
    broadcast_limit = Limits.of(spark).broadcast_keys
    if (
        broadcast_limit
        < n_rows
        <= broadcast_limit * int(spark.conf.get("spark.sql.shuffle.partitions"))
    ):
        return lookup_df.hint("shuffle_hash")
    return broadcast_if_small(lookup_df, n_rows)


def checkpoint_lookup_table(lookup_df: DataFrame) -> DataFrame:
    """Checkpoint and count a table in one pass, then apply ``broadcast_if_small``."""
    return broadcast_if_small(*checkpoint_with(lookup_df, "count(*)"))


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_by``, nulls first. Deduplicates before the shuffle."""
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    last_rows = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *value_cols)).alias("last")
    )
    return last_rows.select(*keys, "last.*").select(df.columns)


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    score_col: str,
    tiebreak_col: str,
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``n`` rows per key by score, ranked from 1. The lower ``tiebreak_col`` wins ties.

    Spark also applies window limits of up to 1,000 before the shuffle, so each task sends only
    ``n`` rows for a hot key.
    """
    rank_window = Window.partitionBy(*keys).orderBy(
        ranking_key(F.col(score_col)).desc(), tiebreak_col
    )
    return df.withColumn(rank_col, F.row_number().over(rank_window)).filter(
        F.col(rank_col) <= n
    )


def compute_table_fingerprint(df: DataFrame) -> str:
    """Return a short, order-independent fingerprint of a table of distinct rows."""
    n_rows, digest = df.selectExpr("count(*)", "hex(bit_xor(xxhash64(*)))").first()
    return f"{n_rows}x{digest or 0}"


def stack(tables: Sequence[DataFrame | None]) -> DataFrame:
    """Union tables by column name, skipping None entries. Missing columns are filled with null."""
    dfs = [table for table in tables if table is not None]
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_labels(label_col: str, tables: dict) -> DataFrame:
    """Union tables with ``stack``, adding each table's dict key as a leading label column."""
    return stack(
        [df.select(F.lit(key).alias(label_col), "*") for key, df in tables.items()]
    )


def create_label_table(
    spark: SparkSession, label_col: str, values: Sequence
) -> DataFrame:
    """Create a single-column table of literals, for reports that need a row even without data."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(label_col)
    )
