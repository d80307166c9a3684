"""Queries that profile the ratings data before model fitting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemesh.operators import profiling
from tastemesh.operators.ratings import (
    is_training,
    compute_rating_means,
    collect_user_histories,
)
from tastemesh.plans import inputs
from tastemesh.sources.tables import read_table


def dataset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating, user and movie counts and the density of the rating matrix."""
    raw_ratings = read_table(spark, data_dir, "ratings")
    return profiling.summarize_dataset(
        raw_ratings, read_table(spark, data_dir, "movies")
    )


def ratings_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and fraction of a table's rows that fail each data quality check."""
    raw_ratings = read_table(spark, data_dir, "ratings")
    return profiling.audit_quality(raw_ratings, read_table(spark, data_dir, "movies"))


def duplicate_rating_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs that were rated more than once, harmless repeats as well as conflicts."""
    return profiling.find_duplicate_pairs(read_table(spark, data_dir, "ratings"))


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's rater count, mean rating and number of rater pairs."""
    ratings = inputs.ratings(spark, data_dir)
    return profiling.compute_movie_stats(
        ratings, inputs.load_latest_titles(spark, data_dir)
    )


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the rating counts per user and per movie.

    Useful for choosing a minimum overlap and anticipating data skew.
    """
    return profiling.compute_activity_quantiles(read_table(spark, data_dir, "ratings"))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each current rating as train or validation using a deterministic 70/30 split."""
    split_name = F.when(is_training(), "train").otherwise("validation")
    return inputs.ratings(spark, data_dir).withColumn("split_name", split_name)


def user_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's rating count and the mean rating used to centre predictions."""
    return compute_rating_means(inputs.ratings(spark, data_dir))


def user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's movie IDs and ratings into two parallel arrays."""
    return collect_user_histories(inputs.ratings(spark, data_dir))
