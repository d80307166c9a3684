"""Parse the numbered lines of the ratings and movies CSV files into typed rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemesh.functions.parsing import parse_movie, parse_rating
from tastemesh.operators.ratings import PAIR_KEY
from tastemesh.operators.titles import get_latest_titles


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Parse lines into (line_no, user_id, movie_id, rating), dropping headers and invalid lines."""
    return _parse_valid_lines(lines, parse_rating(F.col("line")))


def deduplicate_rating_lines(parsed: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the first rating per (user_id, movie_id), plus any extra aggregates of its lines."""
    return parsed.groupBy(PAIR_KEY).agg(
        F.min_by("rating", "line_no").alias("rating"), *extra_aggs
    )


def parse_titles(lines: DataFrame) -> DataFrame:
    """Return (movie_id, title) from each movie's last well-formed line."""
    return get_latest_titles(
        _parse_valid_lines(lines, parse_movie(F.col("line"))), "line_no"
    )


def filter_unparsed_lines(lines: DataFrame, record: Column) -> DataFrame:
    """Return the lines whose parsed record is null."""
    return (
        _with_parsed_fields(lines, record)
        .filter("movie_id IS NULL")
        .select(lines.columns)
    )


def _parse_valid_lines(lines: DataFrame, record: Column) -> DataFrame:
    return (
        _with_parsed_fields(lines, record).filter("movie_id IS NOT NULL").drop("line")
    )


def _with_parsed_fields(lines: DataFrame, record: Column) -> DataFrame:
    # The inline() generator blocks predicate pushdown, so each line is parsed only once.
    return lines.withColumn("record", record).selectExpr(
        *lines.columns, "inline(array(record))"
    )
