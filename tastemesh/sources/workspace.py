"""Checkpoints and scratch paths on shared storage, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="tastemesh-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def passing_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Create a temporary directory at a ``new_scratch_path``, and delete it on exit."""
    temp_dir = new_scratch_path(spark, prefix)
    path = spark._jvm.org.apache.hadoop.fs.Path(temp_dir)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(path)
    try:
        yield temp_dir
    finally:
        fs.delete(path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the shared directory and truncate its lineage.

    Upstream shuffle files are cleaned up immediately rather than at a later garbage collection.
    """
    get_shared_dir(df.sparkSession)
    # Re-alias the columns so a later join with an ancestor is not treated as a self-join.
    aliased = df.toDF(*df.columns)
    checkpointed = aliased.checkpoint()
    aliased._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)
    return checkpointed


def checkpoint_with(df: DataFrame, *aggregates: str) -> tuple:
    """Return ``checkpoint(df)`` followed by each SQL aggregate's value, computed in one pass."""
    observation = Observation()
    metrics = (F.expr(sql).alias(f"figure_{i}") for i, sql in enumerate(aggregates))
    return checkpoint(df.observe(observation, *metrics)), *observation.get.values()


def release_checkpoint(checkpointed: DataFrame) -> None:
    """Delete the files written by ``checkpoint``. The DataFrame must not be read afterwards."""
    spark = checkpointed.sparkSession
    rdd = checkpointed._jdf.queryExecution().logical().rdd()
    path = spark._jvm.org.apache.hadoop.fs.Path(rdd.getCheckpointFile().get())
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
