"""Queries that load files and change feeds into tables, and export tables to files."""

from pyspark.sql import DataFrame, SparkSession

from tastemesh.jobs import loading, matrix_reports
from tastemesh.plans import inputs
from tastemesh.sources.rating_table import RatingTable
from tastemesh.sources.tables import read_table, get_table_path
from tastemesh.sources.workspace import new_scratch_path


def load_ratings_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ratings file into a typed table, dropping headers and malformed lines."""
    path = get_table_path(data_dir, "rating_lines")
    return loading.load_ratings(spark, path, new_scratch_path(spark, "ratings"))


def load_movies_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the movies file into a table with one full title per movie."""
    path = get_table_path(data_dir, "movie_lines")
    return loading.load_movies(spark, path, new_scratch_path(spark, "titles"))


def load_rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the non-zero cells of the matrix file with positional IDs and a ``rated`` flag."""
    path = get_table_path(data_dir, "matrix_lines")
    return loading.load_matrix(spark, path, new_scratch_path(spark, "matrix"))


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected lines of all three input files, each with its rejection reason."""
    paths = [
        get_table_path(data_dir, name)
        for name in ("rating_lines", "movie_lines", "matrix_lines")
    ]
    return loading.quarantine_lines(
        spark, *paths, new_scratch_path(spark, "quarantine")
    )


def matrix_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the panel ratings to a dense matrix file and read its rows back."""
    panel_ratings = inputs.load_latest_ratings(spark, data_dir, "panel_ratings")
    export = matrix_reports.export_matrix(
        panel_ratings, new_scratch_path(spark, "matrix")
    )
    matrix_rows = export.matrix().rows.toDF("row_no", "cells")
    return matrix_rows.join(export.rows(), "row_no").select(
        "row_no", "user_id", "cells"
    )


def merge_rating_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the stored table of current ratings and return the result."""
    table = RatingTable(spark, new_scratch_path(spark, "current-ratings"))
    table.seed(read_table(spark, data_dir, "ratings"))
    table.merge(read_table(spark, data_dir, "rating_changes"))
    return table.read()
