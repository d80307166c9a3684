"""Queries that run a streaming job over all available data and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from tastemesh.operators.factors import union_factors, explode_factors
from tastemesh.operators.keyed import stack
from tastemesh.operators.neighbours import NeighbourModel
from tastemesh.operators.ratings import RATING_COLUMNS
from tastemesh.plans import inputs
from tastemesh.sources.tables import read_table, read_table_stream
from tastemesh.sources.workspace import new_scratch_path
from tastemesh.streaming import factors, ratings, serving


def stream_ingest_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest rating lines, returning each line's ``accepted`` flag and parsed fields if valid."""
    lines = read_table_stream(spark, data_dir, "rating_lines")
    accepted, rejected = ratings.ingest_lines(lines, new_scratch_path(spark, "ingest"))
    return stack(
        [
            accepted.selectExpr("line_no", "true AS accepted", *RATING_COLUMNS),
            rejected.selectExpr("line_no", "false AS accepted"),
        ]
    )


def stream_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest rating per user and movie from the ratings stream."""
    rating_stream = read_table_stream(spark, data_dir, "ratings")
    return ratings.track_current_ratings(
        rating_stream, new_scratch_path(spark, "current-ratings")
    )


def stream_user_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each user's rating count and mean across inserts, updates and deletes."""
    rating_log, changes = _read_log_and_change_stream(spark, data_dir)
    return ratings.track_user_means(
        rating_log, changes, new_scratch_path(spark, "means")
    )


def stream_daily_movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's daily rating count and mean, dropping duplicates and very late rows."""
    rating_stream = read_table_stream(spark, data_dir, "ratings")
    return ratings.count_daily_ratings(
        rating_stream, new_scratch_path(spark, "daily-ratings")
    )


def stream_request_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming requests using the stored vectors, returning one response per request."""
    requests = read_table_stream(spark, data_dir, "score_requests")
    user_vectors, movie_vectors = inputs.vectors(spark, data_dir)
    return serving.score_request_stream(
        requests, user_vectors, movie_vectors, new_scratch_path(spark, "answers")
    )


def stream_request_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to the first valid rating that follows it within a week, if any."""
    streams = [
        read_table_stream(spark, data_dir, name)
        for name in ("score_requests", "rating_changes")
    ]
    return serving.match_feedback(*streams, new_scratch_path(spark, "feedback"))


def stream_live_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily prediction error of a static neighbour model on incoming ratings."""
    model = NeighbourModel.fit(inputs.load_latest_ratings(spark, data_dir))
    changes = read_table_stream(spark, data_dir, "rating_changes")
    return serving.monitor_accuracy(
        model, changes, new_scratch_path(spark, "live-accuracy")
    )


def stream_user_fold_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the factors of each user whose ratings changed."""
    movie_vectors = inputs.movie_vectors(spark, data_dir)
    output_path = new_scratch_path(spark, "fold-in")
    return explode_factors(
        factors.fold_in_users(
            *_read_log_and_change_stream(spark, data_dir), movie_vectors, output_path
        )
    )


def stream_online_factor_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train online from the stored vectors as changes arrive and return all user and movie factors."""
    initial_vectors = inputs.vectors(spark, data_dir)
    output_path = new_scratch_path(spark, "online-training")
    trained_vectors = factors.train_online(
        *_read_log_and_change_stream(spark, data_dir), *initial_vectors, output_path
    )
    return explode_factors(union_factors(*trained_vectors))


def _read_log_and_change_stream(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "ratings"), read_table_stream(
        spark, data_dir, "rating_changes"
    )
