"""Forward as-of join that matches each request with the first rating that followed it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemesh.functions.columns import MICROS_PER_SECOND, SECONDS_PER_DAY, time_slot
from tastemesh.operators.keyed import stack
from tastemesh.operators.ratings import PAIR_KEY
from tastemesh.sources.workspace import checkpoint

FEEDBACK_WINDOW_SECONDS = 7 * SECONDS_PER_DAY
_TIME_BUCKET_SECONDS = 600


def join_first_feedback(
    requests: DataFrame,
    feedback: DataFrame,
    within_seconds: int = FEEDBACK_WINDOW_SECONDS,
) -> DataFrame:
    """Add the ``change_id``, ``rating`` and ``delay_seconds`` of each request's first feedback.

    Feedback matches if it has the request's user and movie, and its ``changed_at`` is between
    ``requested_at`` and ``within_seconds`` later. Ties are broken by the lower ``change_id``.

    To avoid a many-to-many join, each user-movie pair's requests and feedback are unioned and
    scanned in reverse time order. Events are grouped into short time buckets so that a hot key
    spreads over many tasks. A request with no later feedback in its own bucket falls back to the
    earliest feedback in subsequent buckets.
    """
    feedback_struct = F.struct("changed_at", "change_id", "rating").alias("answer")
    events = [
        requests.select(*PAIR_KEY, F.col("requested_at").alias("moment")),
        feedback.select(
            *PAIR_KEY, F.col("changed_at").alias("moment"), feedback_struct
        ),
    ]
    timeline = (
        stack(events).groupBy(*PAIR_KEY, "moment").agg(F.min("answer").alias("answer"))
    )
    timeline = checkpoint(
        timeline.withColumn("slot", time_slot("moment", _TIME_BUCKET_SECONDS))
    )

    later_buckets_window = Window.partitionBy(PAIR_KEY).orderBy(F.desc("slot"))
    later_buckets_window = later_buckets_window.rowsBetween(
        Window.unboundedPreceding, -1
    )
    buckets = timeline.groupBy(*PAIR_KEY, "slot").agg(F.min("answer").alias("first"))
    backfilled = buckets.withColumn("next", F.min("first").over(later_buckets_window))
    within_bucket_window = Window.partitionBy(*PAIR_KEY, "slot").orderBy(
        F.desc("moment")
    )
    first_feedback = timeline.join(backfilled, [*PAIR_KEY, "slot"]).select(
        *PAIR_KEY,
        F.col("moment").alias("requested_at"),
        F.coalesce(F.min("answer").over(within_bucket_window), "next").alias("answer"),
    )

    delay_micros = F.unix_micros("answer.changed_at") - F.unix_micros("requested_at")
    delay_seconds = F.floor(delay_micros / MICROS_PER_SECOND).alias("delay_seconds")
    matched = first_feedback.filter(delay_micros <= within_seconds * MICROS_PER_SECOND)
    matched = matched.select(
        *PAIR_KEY, "requested_at", "answer.change_id", "answer.rating", delay_seconds
    )
    return requests.join(matched, [*PAIR_KEY, "requested_at"], "left")
