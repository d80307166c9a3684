"""Loaders for the cleaned inputs shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from tastemesh.operators.factors import filter_valid_vectors
from tastemesh.operators.ratings import get_latest_ratings, holdout_split
from tastemesh.operators.titles import get_latest_titles
from tastemesh.sources.csv_files import deduplicate_rating_lines, parse_ratings
from tastemesh.sources.matrix_files import DenseMatrix
from tastemesh.sources.tables import read_table, get_table_path
from tastemesh.sources.workspace import checkpoint


def ratings(
    spark: SparkSession, data_dir: str, table_name: str = "ratings"
) -> DataFrame:
    """Load the latest rating per user and movie without checkpointing, for single use."""
    return get_latest_ratings(read_table(spark, data_dir, table_name))


def load_latest_ratings(
    spark: SparkSession, data_dir: str, table_name: str = "ratings"
) -> DataFrame:
    """Load the latest rating per user and movie, checkpointed for reuse."""
    return checkpoint(ratings(spark, data_dir, table_name))


def split(
    spark: SparkSession, data_dir: str, table_name: str = "ratings"
) -> tuple[DataFrame, DataFrame]:
    """Split a table's latest ratings into training and validation sets."""
    return holdout_split(ratings(spark, data_dir, table_name))


def load_file_split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse and deduplicate the ratings file, then split it into training and validation sets."""
    return holdout_split(
        deduplicate_rating_lines(
            parse_ratings(read_table(spark, data_dir, "rating_lines"))
        )
    )


def load_matrix_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the matrix file as ratings that cover all of its valid rows and columns."""
    matrix = DenseMatrix.read(spark, get_table_path(data_dir, "matrix_lines"))
    return checkpoint(matrix.ratings_with_shape())


def load_latest_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest catalogue title for each movie."""
    return get_latest_titles(read_table(spark, data_dir, "movies"))


def load_requesting_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the distinct IDs of users who sent a scoring request."""
    return (
        read_table(spark, data_dir, "score_requests")
        .select("user_id")
        .dropna()
        .distinct()
    )


def user_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored user vectors, dropping invalid ones."""
    return filter_valid_vectors(read_table(spark, data_dir, "user_vectors"))


def movie_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored movie vectors, dropping invalid ones."""
    return filter_valid_vectors(read_table(spark, data_dir, "movie_vectors"))


def vectors(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return the results of ``user_vectors`` and ``movie_vectors`` as a tuple."""
    return user_vectors(spark, data_dir), movie_vectors(spark, data_dir)
