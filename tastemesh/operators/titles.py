"""Deduplicate and look up movie titles from the catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.operators.keyed import hint_join_if_small, lookup_join
from tastemesh.sources.workspace import checkpoint_with

# When estimating join size, this many bytes of title text count as one narrow row.
_BYTES_PER_ROW = 128


def get_latest_titles(entries: DataFrame, order_col: str = "entry_no") -> DataFrame:
    """Return (movie_id, title) from each movie's latest entry, even if that title is null."""
    return entries.groupBy("movie_id").agg(F.max_by("title", order_col).alias("title"))


def filter_referenced_titles(
    df: DataFrame, titles: DataFrame, movie_col: str = "movie_id"
) -> DataFrame:
    """Keep only the titles referenced by a large, stored ``df``, so the join avoids sorting it."""
    referenced = lookup_join(
        titles,
        df.select(movie_col).toDF("movie_id").distinct(),
        "movie_id",
        "left_semi",
    )
    size_expr = f"count(*) + coalesce(sum(octet_length(title)), 0) div {_BYTES_PER_ROW}"
    return hint_join_if_small(*checkpoint_with(referenced, size_expr))


def attach_titles(
    df: DataFrame, titles: DataFrame, movie_col: str = "movie_id"
) -> DataFrame:
    """Left-join ``title`` on ``movie_col``. Movies missing from the catalogue get a null title."""
    joined = lookup_join(
        df, titles.withColumnRenamed("movie_id", movie_col), movie_col, "left"
    )
    return joined.select(*df.columns, "title")
