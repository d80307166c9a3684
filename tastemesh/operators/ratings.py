"""Deduplicate a rating log to one rating per user and movie, then split and summarise it."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemesh.functions.columns import is_finite, stable_hash
from tastemesh.operators.keyed import last_per_key
from tastemesh.settings import SEED, SPLIT_WEIGHTS
from tastemesh.sources.workspace import checkpoint

PAIR_KEY = ["user_id", "movie_id"]
RATING_COLUMNS = [*PAIR_KEY, "rating"]
CHANGE_ORDER = ["changed_at", "change_id"]


def has_ids() -> Column:
    """Return a condition that is true when both ``user_id`` and ``movie_id`` are non-null."""
    return F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()


def filter_valid_ratings(rating_log: DataFrame) -> DataFrame:
    """Keep rows with both ids and a finite rating. Zero and out-of-range ratings are unchanged."""
    return rating_log.filter(has_ids() & is_finite("rating"))


def get_rated_pairs(rating_log: DataFrame) -> DataFrame:
    """The distinct (user_id, movie_id) with a usable rating. No rating goes beyond the scan."""
    return filter_valid_ratings(rating_log).select(PAIR_KEY).distinct()


def get_latest_ratings_with_timestamp(rating_log: DataFrame) -> DataFrame:
    """Return each pair's latest valid rating and its timestamp.

    Null timestamps count as oldest, and ties go to the highest rating.
    """
    return last_per_key(
        filter_valid_ratings(rating_log).select(*RATING_COLUMNS, "rated_at"),
        PAIR_KEY,
        ["rated_at"],
    )


def get_latest_ratings(rating_log: DataFrame) -> DataFrame:
    """Return (user_id, movie_id, rating) with each pair's latest valid rating."""
    return get_latest_ratings_with_timestamp(rating_log).select(RATING_COLUMNS)


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Keep changes that have both ids and are either deletes or have a finite rating."""
    return changes.filter(has_ids() & (F.col("is_delete") | is_finite("rating")))


def filter_upserts(changes: DataFrame) -> DataFrame:
    """Keep valid changes that insert or update a rating."""
    return filter_valid_ratings(changes).filter(~F.col("is_delete"))


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return each pair's latest valid change, breaking ties by the highest ``change_id``."""
    return last_per_key(filter_valid_changes(changes), PAIR_KEY, CHANGE_ORDER)


def apply_changes(ratings: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply each pair's latest valid change to the ratings, as an upsert or a delete."""
    latest_changes = get_latest_changes(changes)
    unchanged = ratings.join(latest_changes, PAIR_KEY, "left_anti").select(
        RATING_COLUMNS
    )
    return unchanged.unionByName(
        latest_changes.filter(~F.col("is_delete")).select(RATING_COLUMNS)
    )


def pair_bucket(n_buckets: int, seed: int = SEED) -> Column:
    """Hash the pair key to a deterministic bucket in ``0 .. n_buckets - 1``."""
    return stable_hash(F.lit(seed), F.col("user_id"), F.col("movie_id")) % n_buckets


def is_training(weights: tuple[int, int] = SPLIT_WEIGHTS, seed: int = SEED) -> Column:
    """Return a condition that selects the training pairs of a split with the given weights."""
    return pair_bucket(sum(weights), seed) < weights[0]


def holdout_split(
    ratings: DataFrame, weights: tuple[int, int] = SPLIT_WEIGHTS, seed: int = SEED
) -> tuple[DataFrame, DataFrame]:
    """Split all ratings into disjoint training and validation sets that share one checkpoint."""
    flagged = checkpoint(ratings.withColumn("trains", is_training(weights, seed)))
    return flagged.filter("trains").drop("trains"), flagged.filter("NOT trains").drop(
        "trains"
    )


def temporal_split(
    rating_log: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Return the ratings as of ``cutoff``, and the latest ratings of pairs first rated since."""
    timestamped = filter_valid_ratings(rating_log).filter(F.col("rated_at").isNotNull())
    timestamped = timestamped.select(
        *RATING_COLUMNS, "rated_at", (F.col("rated_at") < cutoff).alias("trains")
    )
    flagged = checkpoint(
        last_per_key(timestamped, PAIR_KEY, ["trains", "rated_at", "rating"])
    )
    return flagged.filter("trains").select(RATING_COLUMNS), flagged.filter(
        "NOT trains"
    ).drop("trains")


def transpose_ratings(ratings: DataFrame) -> DataFrame:
    """Swap ``user_id`` and ``movie_id``, so that operators on users apply to movies."""
    return ratings.selectExpr("movie_id AS user_id", "user_id AS movie_id", "rating")


def compute_rating_means(ratings: DataFrame, key: str = "user_id") -> DataFrame:
    """Return (key, n_ratings, mean_rating) for each user or each movie."""
    return ratings.groupBy(key).agg(
        F.count("*").alias("n_ratings"), F.avg("rating").alias("mean_rating")
    )


def collect_user_histories(ratings: DataFrame) -> DataFrame:
    """Collect each user's movie ids, in ascending order, and ratings into two parallel arrays.

    This is an export format: row size grows with the user's history. The models read the bounded
    slices of ``histories.pack_histories`` instead.
    """
    history = F.sort_array(F.collect_list(F.struct("movie_id", "rating"))).alias(
        "history"
    )
    return (
        ratings.groupBy("user_id")
        .agg(history)
        .selectExpr(
            "user_id",
            "history.movie_id AS movie_ids",
            "history.rating AS rating_values",
        )
    )
