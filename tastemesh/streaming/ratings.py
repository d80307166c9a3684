"""Streaming jobs that keep rating tables and their aggregates up to date.

See ``runner.run_streams`` for ``every``. Each job returns its table once the stream terminates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.functions.columns import MICROS_PER_SECOND, SECONDS_PER_DAY, utc_date
from tastemesh.functions.parsing import parse_rating
from tastemesh.operators.keyed import checkpoint_lookup_table
from tastemesh.operators.ratings import (
    PAIR_KEY,
    get_latest_ratings_with_timestamp,
    compute_rating_means,
    filter_valid_ratings,
)
from tastemesh.sources.csv_files import filter_unparsed_lines, parse_ratings
from tastemesh.sources.keyed_table import KeyedTable
from tastemesh.sources.rating_table import StreamingRatingState
from tastemesh.streaming.runner import append_to_tables, run_foreach_batch

MAX_LATENESS_SECONDS = 7 * SECONDS_PER_DAY


def ingest_lines(
    lines: DataFrame, output: str, every: str | None = None
) -> tuple[DataFrame, ...]:
    """Append each rating line exactly once, to the typed ``ratings`` table or to ``quarantine``."""
    streams = {
        "ratings": parse_ratings(lines),
        "quarantine": filter_unparsed_lines(lines, parse_rating(F.col("line"))),
    }
    return append_to_tables(streams, output, every)


def track_current_ratings(
    log: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Maintain the latest rating for each user and movie.

    The upsert resolves conflicts by timestamp, so the stream is stateless and accepts any late row.
    """
    schema = "user_id long, movie_id long, rating double, rated_at timestamp"
    table = KeyedTable(
        log.sparkSession, f"{output}/ratings", schema, PAIR_KEY, ["rated_at", "rating"]
    )
    run_foreach_batch(
        log,
        lambda batch_df, batch_id: table.upsert(
            get_latest_ratings_with_timestamp(batch_df), batch_id
        ),
        output,
        every,
    )
    return table.read()


def track_user_means(
    log: DataFrame, changes: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Maintain each user's rating count and mean from a static log and a change stream.

    Each batch recomputes its users' aggregates from their ratings, so no error accumulates.
    """
    rating_state = StreamingRatingState(log, output)
    schema = "user_id long, n_ratings long, mean_rating double"
    means_table = KeyedTable(log.sparkSession, f"{output}/means", schema, ["user_id"])
    means_table.seed(compute_rating_means(rating_state.at_start))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        user_ids = rating_state.follow(batch_df, batch_id).select("user_id").distinct()
        user_stats = compute_rating_means(
            rating_state.of(checkpoint_lookup_table(user_ids))
        )
        means_table.upsert(
            user_ids.join(user_stats, "user_id", "left"),
            batch_id,
            remove="n_ratings IS NULL",
        )

    run_foreach_batch(changes, process_batch, output, every)
    return means_table.read()


def count_daily_ratings(
    log: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Count and average each movie's distinct ratings by UTC day, regardless of arrival order.

    A row is dropped as late only if ``received_at`` is more than a week after ``rated_at``. The
    deduplication state and running aggregates are in Spark's state store, so a batch computes only
    the affected days and movies. There is no watermark, since it would drop an on-time row whose
    file lands late.
    """
    key_cols = ["movie_id", "rated_on"]
    schema = "movie_id long, rated_on date"
    schema += ", n_ratings long, mean_rating double"
    daily_table = KeyedTable(log.sparkSession, f"{output}/daily", schema, key_cols)
    delay_micros = F.unix_micros("received_at") - F.unix_micros("rated_at")
    on_time = filter_valid_ratings(log).filter(
        delay_micros <= MAX_LATENESS_SECONDS * MICROS_PER_SECOND
    )
    # The state store compares keys bytewise, so add zero to normalise -0.0 to 0.0.
    deduplicated = on_time.selectExpr(
        *PAIR_KEY, "rating + 0D AS rating", "rated_at"
    ).dropDuplicates()
    daily_stats = deduplicated.groupBy(
        "movie_id", utc_date("rated_at").alias("rated_on")
    ).agg(F.count("*").alias("n_ratings"), F.avg("rating").alias("mean_rating"))
    run_foreach_batch(daily_stats, daily_table.upsert, output, every, stateful=True)
    return daily_table.read()
