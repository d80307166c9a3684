"""Bucketed tables in the shared directory, which need no shuffle to join or group by their key."""

import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tastemesh.sources.workspace import new_scratch_path


def write_bucketed(df: DataFrame, key: str, n_keys: int) -> DataFrame:
    """Write a bucketed table with about one key per bucket, and read it back.

    Bucketing requires a catalog entry, so the table is registered just long enough to be loaded.
    It is an external table, so dropping it leaves the files in place.
    """
    spark = df.sparkSession
    table_name = f"tastemesh_{uuid.uuid4().hex}"
    writer = df.write.format("parquet").bucketBy(_get_bucket_count(spark, n_keys), key)
    writer.saveAsTable(table_name, path=new_scratch_path(spark, "buckets"))
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def generate_balanced_bucket_keys(spark: SparkSession, n_keys: int) -> np.ndarray:
    """Return distinct int keys that hash evenly in ``write_bucketed``, unlike sequential keys."""
    candidates = spark.range(8 * n_keys, numPartitions=1)
    buckets = candidates.selectExpr(
        f"pmod(hash(int(id)), {_get_bucket_count(spark, n_keys)})"
    ).toArrow()[0]
    keys = np.argsort(buckets, kind="stable")
    buckets = np.sort(buckets)
    rank_in_bucket = np.arange(len(keys)) - buckets.searchsorted(buckets)
    return keys[np.argsort(rank_in_bucket, kind="stable")[:n_keys]].astype(np.int32)


def _get_bucket_count(spark: SparkSession, n_keys: int) -> int:
    return min(n_keys, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")))
