"""Detect communities of users who rate mostly the same movies, using label propagation.

Joining users with their movies' vectors shuffles each vector once per task that needs it. With
randomly partitioned users, that is nearly once per rating. With users partitioned by community, it
is only a few times per movie. The communities affect performance only, never results.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.operators.keyed import (
    broadcast_if_small,
    checkpoint_lookup_table,
    lookup_join,
)
from tastemesh.operators.numbering import with_row_number
from tastemesh.operators.ratings import PAIR_KEY
from tastemesh.operators.tiles import BlockSplitter
from tastemesh.sources.workspace import checkpoint

# Movies with more ratings per stripe than this are cheap to replicate to every stripe, and too
# popular to identify a community.
_HIT_RATINGS_PER_STRIPE = 64

# Communities are split into about this many buckets per stripe, assigned round-robin by size.
_BUCKETS_PER_STRIPE = 16


def assign_community_stripes(
    ratings: DataFrame,
    users: DataFrame,
    movies: DataFrame,
    n_stripes: int,
    n_ratings: int,
) -> DataFrame:
    """Partition all users into stripes with similar rating counts and few distinct movies each.

    Returns (user_id, stripe). Each user's initial label is their most-rated movie within the
    popularity threshold. Each movie then takes the most frequent label among its raters, and each
    user the most frequent label among their movies (Raghavan, Albert and Kumara, 2007).

    Args:
        ratings: stored or checkpointed.
        users, movies: each ``user_id`` and each ``movie_id`` with its rating count ``n``.
    """
    pairs = ratings.select(PAIR_KEY)
    long_tail_movies = broadcast_if_small(
        movies.filter(F.col("n") <= _HIT_RATINGS_PER_STRIPE * n_stripes)
    )
    initial_label = F.expr("max(struct(n, movie_id)).movie_id AS label")
    user_labels = (
        lookup_join(pairs, long_tail_movies, "movie_id")
        .groupBy("user_id")
        .agg(initial_label)
    )
    movie_labels = _most_frequent_label(
        lookup_join(pairs, user_labels, "user_id"), "movie_id"
    )
    movie_labels = checkpoint_lookup_table(
        lookup_join(movie_labels, long_tail_movies, "movie_id", "left_semi")
    )
    user_labels = _most_frequent_label(
        lookup_join(pairs, movie_labels, "movie_id"), "user_id"
    )

    label_expr = "coalesce(label, xxhash64(user_id)) AS label"
    members = checkpoint(
        users.join(user_labels, "user_id", "left").selectExpr(
            "user_id", "n", label_expr
        )
    )
    ratings_per_bucket = max(n_ratings // (n_stripes * _BUCKETS_PER_STRIPE), 1)
    user_buckets = BlockSplitter(members, ratings_per_bucket, "n", key="label").divide(
        members, "user_id"
    )
    user_buckets = user_buckets.selectExpr(
        "user_id", "n", "xxhash64(label, part) AS piece"
    )
    bucket_sizes = user_buckets.groupBy("piece").agg(F.sum("n").alias("size"))
    ranked_buckets = with_row_number(bucket_sizes, [F.desc("size"), "piece"], "turn")
    return lookup_join(user_buckets, ranked_buckets, "piece").selectExpr(
        "user_id", f"turn % {n_stripes} AS stripe"
    )


def _most_frequent_label(votes: DataFrame, key: str) -> DataFrame:
    """Return each key's most frequent label, breaking ties consistently so that labels converge."""
    counts = votes.groupBy(key, "label").count()
    return counts.groupBy(key).agg(F.expr("max(struct(count, label)).label AS label"))
