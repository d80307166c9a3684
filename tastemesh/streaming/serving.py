"""Streaming jobs for model serving: request scoring, feedback matching and accuracy monitoring.

Retries can arrive arbitrarily late, so deduplication keeps ids in Spark's state store without a
watermark. See ``runner.run_streams`` for ``every``. Each job returns its table on termination.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.functions.columns import SECONDS_PER_DAY, time_slot, utc_date
from tastemesh.operators.factors import score_pairs
from tastemesh.operators.feedback import FEEDBACK_WINDOW_SECONDS, join_first_feedback
from tastemesh.operators.keyed import checkpoint_lookup_table, stack
from tastemesh.operators.metrics import with_error
from tastemesh.operators.neighbours import NeighbourModel
from tastemesh.operators.ratings import PAIR_KEY, has_ids, filter_upserts
from tastemesh.settings import RANK
from tastemesh.sources.keyed_table import KeyedTable
from tastemesh.sources.workspace import checkpoint, checkpoint_with
from tastemesh.streaming.runner import append_to_tables, run_foreach_batch

_REQUEST_SCHEMA = "request_id long, user_id long, movie_id long"
_MATCH_SCHEMA = f"{_REQUEST_SCHEMA}, change_id long, rating double, delay_seconds long"
_DAILY_ERROR_SCHEMA = "changed_on date, n long, squared double, absolute double"


def score_request_stream(
    requests: DataFrame,
    user_factors: DataFrame,
    movie_factors: DataFrame,
    output: str,
    every: str | None = None,
    rank: int = RANK,
) -> DataFrame:
    """Deduplicate requests by id and append scores from static factors; see ``score_pairs``."""
    deduped_df = requests.select("request_id", *PAIR_KEY).dropDuplicates(["request_id"])
    return append_to_tables(
        {"answers": score_pairs(deduped_df, user_factors, movie_factors, rank)},
        output,
        every,
    )[0]


def match_feedback(
    requests: DataFrame, changes: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Match each request to the first rating that followed it within a week, if any.

    A request is stored immediately, even if unmatched, and is rematched whenever either stream
    delivers an event for its (user, movie) pair. Both streams are appended to one table partitioned
    by day, and each batch reads only the partitions within a week of its own date range. A replayed
    batch appends duplicate rows, which does not affect the matches.
    """
    spark = requests.sparkSession
    events_path = f"{output}/events"
    matches = KeyedTable(spark, f"{output}/matches", _MATCH_SCHEMA, ["request_id"])
    window_days = FEEDBACK_WINDOW_SECONDS // SECONDS_PER_DAY

    def upsert_matches(batch_df: DataFrame, batch_no: int) -> None:
        day = time_slot(F.coalesce("requested_at", "changed_at"), SECONDS_PER_DAY)
        batch_df, min_day, max_day = checkpoint_with(
            batch_df.withColumn("day", day), "min(day)", "max(day)"
        )
        if min_day is None:
            return
        batch_df.hint("rebalance", "day").write.parquet(events_path, "append", "day")
        events_df = spark.read.schema(batch_df.schema).parquet(events_path)
        events_df = events_df.filter(
            F.col("day").between(min_day - window_days, max_day + window_days)
        )
        batch_keys_df = checkpoint_lookup_table(batch_df.select(PAIR_KEY).distinct())
        events_df = checkpoint(events_df.join(batch_keys_df, PAIR_KEY, "left_semi"))
        requests_df = events_df.filter(f"request_id IS NOT NULL AND day <= {max_day}")
        requests_df = requests_df.select(
            "request_id", *PAIR_KEY, "requested_at"
        ).distinct()
        matches.upsert(
            join_first_feedback(requests_df, events_df.filter("change_id IS NOT NULL")),
            batch_no,
        )

    run_foreach_batch(
        stack([requests.filter(has_ids()), filter_upserts(changes)]),
        upsert_matches,
        output,
        every,
    )
    return matches.read()


def monitor_accuracy(
    model: NeighbourModel, changes: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Track a fixed model's ``n``, ``rmse`` and ``mae`` on new ratings, grouped by UTC date."""
    daily_errors = KeyedTable(
        model.lists.sparkSession, f"{output}/daily", _DAILY_ERROR_SCHEMA, ["changed_on"]
    )

    def upsert_daily_errors(batch_df: DataFrame, batch_no: int) -> None:
        errors_df = with_error(model.for_users(batch_df).predict(batch_df)).select(
            utc_date("changed_at").alias("changed_on"),
            F.lit(1).alias("n"),
            F.pow("error", 2).alias("squared"),
            F.abs("error").alias("absolute"),
        )
        agg_exprs = [F.sum(name).alias(name) for name in ("n", "squared", "absolute")]
        totals_df = (
            stack([daily_errors.read(before=batch_no), errors_df])
            .groupBy("changed_on")
            .agg(*agg_exprs)
        )
        daily_errors.upsert(totals_df, batch_no)

    run_foreach_batch(
        filter_upserts(changes).dropDuplicates(["change_id"]),
        upsert_daily_errors,
        output,
        every,
        True,
    )
    return daily_errors.read().selectExpr(
        "changed_on", "n", "sqrt(squared / n) rmse", "absolute / n mae"
    )
