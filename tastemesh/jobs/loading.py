"""Load the three input files into typed tables and quarantine rejected lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemesh.functions.columns import is_rated
from tastemesh.operators.keyed import union_with_labels
from tastemesh.operators.ratings import RATING_COLUMNS
from tastemesh.sources import quarantine
from tastemesh.sources.csv_files import parse_ratings, parse_titles
from tastemesh.sources.matrix_files import MATRIX_KEY, DenseMatrix
from tastemesh.sources.text import read_lines, read_numbered_lines
from tastemesh.sources.versions import VersionedDirectory, write_table


def load_ratings(spark: SparkSession, path: str, output_path: str) -> DataFrame:
    """Write and return a table of all valid lines in a ratings file, including duplicates."""
    ratings = parse_ratings(read_lines(spark, path)).select(RATING_COLUMNS)
    return VersionedDirectory(spark, output_path).write_table(ratings)


def load_movies(spark: SparkSession, path: str, output_path: str) -> DataFrame:
    """Write and return a table with one full title per movie in a movies file."""
    return VersionedDirectory(spark, output_path).write_table(
        parse_titles(read_lines(spark, path))
    )


def load_matrix(spark: SparkSession, path: str, output_path: str) -> DataFrame:
    """Write a dense matrix file as a sparse ``ratings`` table and return that table.

    Also writes ``users`` and ``movies`` tables, which preserve all-zero rows and columns.
    """
    matrix = DenseMatrix.read(spark, path)
    tables = {
        "ratings": matrix.ratings().withColumn("rated", is_rated(F.col("rating"))),
        "users": matrix.user_ids(),
        "movies": matrix.movie_ids(),
    }
    return VersionedDirectory(spark, output_path).write_tables(tables)["ratings"]


def quarantine_lines(
    spark: SparkSession,
    ratings_path: str,
    movies_path: str,
    matrix_path: str,
    output_path: str,
) -> DataFrame:
    """Write and return a table of all lines rejected by the loaders, partitioned by ``source``."""
    matrix_lines = read_numbered_lines(spark, matrix_path, MATRIX_KEY)
    rejected_by_source = {
        "rating_lines": quarantine.get_rejected_rating_lines(
            read_numbered_lines(spark, ratings_path)
        ),
        "movie_lines": quarantine.get_rejected_movie_lines(
            read_numbered_lines(spark, movies_path)
        ),
        "matrix_lines": quarantine.get_rejected_matrix_lines(matrix_lines),
    }
    rejected_df = union_with_labels("source", rejected_by_source)
    with VersionedDirectory(spark, output_path).writing() as version_dir:
        return write_table(rejected_df, version_dir, partition_by="source")
