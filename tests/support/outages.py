"""Simulate executor loss by dropping a running job's shuffle outputs and cached blocks."""

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait

_LOCAL_EXECUTOR_ID = "driver"
_INITIAL_DELAY_SECONDS = 0.1
_BACKOFF_FACTOR = 1.08
_MAX_ATTEMPTS = 5

# Inject faults in bursts, as checking for a stage retry is slow enough to act as a delay.
_OUTAGES_PER_BURST = 200


def run_with_stage_retry(spark, job: Callable):
    """Run a job under fault injection and return the result of an attempt that retried a stage.

    All shuffle outputs and cached blocks are dropped repeatedly, with exponential backoff so the
    job finishes on a machine of any speed. Short shuffles can all complete between faults, so
    later attempts inject faults without delay until a stage has been retried.
    """
    for attempt in range(_MAX_ATTEMPTS):
        job_group = uuid.uuid4().hex
        result = _run_with_fault_injection(spark, job, job_group, insist=attempt > 0)
        if _has_retried_stage(spark, job_group):
            return result
    raise AssertionError("no outage hit the job")


def _run_with_fault_injection(spark, job: Callable, job_group: str, insist: bool):
    def run_in_job_group():
        spark.sparkContext.setJobGroup(job_group, "a job with outages")
        return job()

    def simulate_executor_loss():
        spark_env.mapOutputTracker().removeOutputsOnExecutor(_LOCAL_EXECUTOR_ID)
        for rdd_id in spark._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)

    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    delay = _INITIAL_DELAY_SECONDS
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(run_in_job_group)
        while insist and not future.done() and not _has_retried_stage(spark, job_group):
            for _ in range(_OUTAGES_PER_BURST):
                simulate_executor_loss()
        while wait([future], delay).not_done:
            simulate_executor_loss()
            delay *= _BACKOFF_FACTOR
        return future.result()


def _has_retried_stage(spark, job_group: str) -> bool:
    tracker = spark.sparkContext.statusTracker()
    jobs = filter(None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group)))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    return any(stage.currentAttemptId for stage in filter(None, stages))
