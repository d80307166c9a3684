"""Run independent Spark jobs concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from tastemesh.sources.workspace import get_shared_dir

_MAX_THREADS = 8


def run_concurrently(spark: SparkSession, *steps: Callable) -> list:
    """Run steps in a thread pool so their small stages overlap, and return the results in order."""
    get_shared_dir(spark)
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
