"""Skew handling for heavy users, whose histories are sliced because they exceed one row or task.

A single heavy user can be every other user's partner and neighbour. Replicating their history to
every block would cost its length times the number of blocks, so joins select only the ratings that
are needed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.functions.columns import ranking_key
from tastemesh.operators.histories import unpack_histories
from tastemesh.operators.keyed import lookup_join, stack
from tastemesh.operators.numbering import find_first_free_positions, with_row_number
from tastemesh.operators.ratings import PAIR_KEY
from tastemesh.sources.workspace import checkpoint


def any_prolific(slices: DataFrame) -> bool:
    """Return whether any packed row holds only a slice of a history."""
    return slices.filter("NOT whole").count() > 0


def get_heavy_user_ratings(histories: DataFrame) -> DataFrame:
    """Unpack the heavy users' histories to one row per rating."""
    return unpack_histories(histories.filter("NOT whole"))


def excerpts_for_requests(
    needed_slices: DataFrame, histories: DataFrame, marked: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Prune the histories of each block's heavy neighbours to the movies requested in that block.

    Args:
        needed_slices: (block, user_id, slice, whole) for the packed rows of each block's neighbours.
        marked: the requested movies, as (block, movie_ids).

    Returns:
        The rows of ``needed_slices`` that must still be sent in full, and the packed, pruned
        histories.
    """
    heavy_neighbours = (
        needed_slices.filter("NOT whole").select("block", "user_id").distinct()
    )
    requested = lookup_join(_distinct_block_movies(marked), heavy_neighbours, "block")
    return needed_slices.filter("whole"), _pack_ratings(
        requested.join(get_heavy_user_ratings(histories), PAIR_KEY)
    )


def excerpts_for_top(
    needed_slices: DataFrame, histories: DataFrame, marked: DataFrame | None, n: int
) -> tuple[DataFrame, DataFrame]:
    """Prune the history of each block's heaviest neighbour to movies that can reach a top ``n``.

    If a movie is not in ``marked`` and no other neighbour rated it, its score is this neighbour's
    rating for every user. Only the top ``n`` of those movies can be recommended. See
    ``excerpts_for_requests`` for the arguments and return value.
    """
    slice_counts = needed_slices.filter("NOT whole").groupBy("block", "user_id").count()
    heaviest_users = checkpoint(
        slice_counts.groupBy("block").agg(F.max_by("user_id", "count").alias("user_id"))
    )
    other_slices = needed_slices.join(heaviest_users, ["block", "user_id"], "left_anti")
    same_block_slices = lookup_join(
        other_slices, heaviest_users.select("block"), "block", "left_semi"
    )
    required_movies = _distinct_block_movies(
        stack(
            [same_block_slices.join(histories, ["user_id", "slice", "whole"]), marked]
        )
    )

    ranked_ratings = _rank_ratings_per_user(get_heavy_user_ratings(histories))
    required_ratings = checkpoint(
        lookup_join(required_movies, heaviest_users, "block").join(
            ranked_ratings, PAIR_KEY
        )
    )
    free_positions = find_first_free_positions(
        heaviest_users.select("block"), required_ratings, n
    ).drop("turn")
    top_ratings = lookup_join(free_positions, heaviest_users, "block").join(
        ranked_ratings, ["user_id", "place"]
    )
    return other_slices, _pack_ratings(required_ratings.unionByName(top_ratings))


def _rank_ratings_per_user(ratings: DataFrame) -> DataFrame:
    """Add ``place``, the rank of each rating among its user's ratings, highest first."""
    order_by = ["user_id", ranking_key(F.col("rating")).desc(), "movie_id"]
    numbered = with_row_number(ratings, order_by, "place")
    user_starts = numbered.groupBy("user_id").agg(F.min("place").alias("start"))
    ranked = lookup_join(numbered, user_starts, "user_id").withColumn(
        "place", F.expr("place - start + 1")
    )
    return checkpoint(ranked)


def _distinct_block_movies(packed: DataFrame) -> DataFrame:
    return packed.selectExpr("block", "explode(movie_ids) AS movie_id").distinct()


def _pack_ratings(ratings: DataFrame) -> DataFrame:
    items = F.collect_list(F.struct("movie_id", "rating")).alias("items")
    packed = ratings.groupBy("block", "user_id", "slice", "mean_rating").agg(items)
    array_exprs = "items.movie_id AS movie_ids", "items.rating AS rating_values"
    return checkpoint(
        packed.selectExpr("block", "user_id", "mean_rating", *array_exprs)
    )
