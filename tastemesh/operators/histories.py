"""User rating histories, packed into size-bounded rows for the neighbour model to shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemesh.operators.keyed import (
    broadcast_if_small,
    checkpoint_lookup_table,
    lookup_join,
    stack,
)
from tastemesh.operators.ratings import RATING_COLUMNS, compute_rating_means
from tastemesh.operators.tiles import uniform_hash_sql
from tastemesh.settings import MIN_OVERLAP, Limits
from tastemesh.sources.workspace import checkpoint, checkpoint_with, release_checkpoint

# Defines a variant of the ratings: maps a row's rating to its value in that variant, or null if absent.
RatingTransform = Callable[[Column], Column]


def build_means_and_histories(
    ratings: DataFrame, min_ratings: int = MIN_OVERLAP
) -> tuple[DataFrame, DataFrame]:
    """Return the checkpointed results of ``compute_rating_means`` and ``pack_histories``."""
    return _checkpoint_means_and_histories(
        ratings, compute_rating_means(ratings), min_ratings
    )


def pack_variants(
    ratings: DataFrame,
    variants: Sequence[RatingTransform],
    min_ratings: int = MIN_OVERLAP,
) -> tuple[list[DataFrame], DataFrame]:
    """Return each variant's rating means, and combined histories for ``variant_histories``.

    The ``rating`` column is the input to each variant and can have any type.
    """
    variant_ratings = [variant(F.col("rating")) for variant in variants]
    means = ratings.groupBy("user_id").agg(
        F.count("*").alias("n_ratings"),
        F.array(*map(F.count, variant_ratings)).alias("counts"),
        F.array(*map(F.avg, variant_ratings)).alias("mean_rating"),
    )
    means, histories = _checkpoint_means_and_histories(ratings, means, min_ratings)

    def select_variant_means(number: int) -> DataFrame:
        stat_exprs = (
            f"counts[{number}] AS n_ratings",
            f"mean_rating[{number}] AS mean_rating",
        )
        return means.selectExpr("user_id", *stat_exprs).filter("n_ratings > 0")

    return [select_variant_means(number) for number in range(len(variants))], histories


def variant_histories(
    number: int, variant: RatingTransform, combined_histories: DataFrame
) -> DataFrame:
    """Extract one variant's ratings from the ``pack_variants`` histories. Arrays may end up empty."""
    items = F.arrays_zip("movie_ids", "rating_values", "audiences")
    variant_items = F.filter(
        items, lambda item: variant(item["rating_values"]).isNotNull()
    )
    columns = {
        "mean_rating": F.col("mean_rating")[number],
        "movie_ids": F.col("kept.movie_ids"),
        "rating_values": F.transform(
            "kept", lambda item: variant(item["rating_values"])
        ),
        "audiences": F.col("kept.audiences"),
    }
    return (
        combined_histories.withColumn("kept", variant_items)
        .withColumns(columns)
        .drop("kept")
    )


def _checkpoint_means_and_histories(
    ratings: DataFrame, means: DataFrame, min_ratings: int
) -> tuple[DataFrame, DataFrame]:
    means, n_users = checkpoint_with(means, f"count_if(n_ratings >= {min_ratings})")
    users = _filter_active_users(means, min_ratings)
    active_ratings = _filter_ratings_by_users(ratings, users, n_users)
    # These ratings are read twice. If the join needs a shuffle, checkpoint so it runs only once.
    if needs_shuffle := n_users > Limits.of(ratings.sparkSession).broadcast_keys:
        active_ratings = checkpoint(active_ratings)
    histories = checkpoint(
        _collect_histories(
            active_ratings,
            users,
            checkpoint_lookup_table(_aggregate_movie_raters(active_ratings)),
        )
    )
    if needs_shuffle:
        release_checkpoint(active_ratings)
    return means, histories


def count_movie_raters(
    ratings: DataFrame, means: DataFrame, min_ratings: int
) -> DataFrame:
    """Return (movie_id, audience, leader), counting only users with at least ``min_ratings``."""
    return _aggregate_movie_raters(
        _filter_ratings_by_users(ratings, _filter_active_users(means, min_ratings))
    )


def pack_histories(
    ratings: DataFrame, means: DataFrame, min_ratings: int, rater_counts: DataFrame
) -> DataFrame:
    """Pack ratings into arrays for every user with enough ratings to have a neighbour.

    ``ratings`` must be unique by user and movie. Both ``ratings`` and ``means`` are read several
    times, so they should be persisted or checkpointed. The result has these columns:

    - ``user_id`` and ``mean_rating``.
    - ``whole``: true if the row holds the user's entire history. A heavy user, one with more than
      ``Limits.history_ratings`` ratings, is split across several rows, identified by ``slice``.
    - ``movie_ids``, ``rating_values`` and ``audiences``, sorted by ascending movie rater count.
      The similarity search relies on this order being the same for all users.
    - ``circle``: a locality key, the most frequent ``leader`` among the user's movies, excluding
      very popular ones. A movie's ``leader`` identifies its rater with the longest unsplit history.
      Users with the same key tend to share candidate neighbours, so co-locating them is efficient.

    Histories are comparable if they were packed with the same stored ``count_movie_raters`` output.
    Stale counts affect performance but not results; movies missing from the counts sort first.
    """
    users = _filter_active_users(means, min_ratings)
    return _collect_histories(
        _filter_ratings_by_users(ratings, users),
        users,
        broadcast_if_small(rater_counts),
    )


def _filter_active_users(means: DataFrame, min_ratings: int) -> DataFrame:
    return means.filter(F.col("n_ratings") >= min_ratings)


def _filter_ratings_by_users(
    ratings: DataFrame, users: DataFrame, n_users: int | None = None
) -> DataFrame:
    rating_counts = broadcast_if_small(users.select("user_id", "n_ratings"), n_users)
    return lookup_join(ratings.select(RATING_COLUMNS), rating_counts, "user_id")


def _aggregate_movie_raters(active_ratings: DataFrame) -> DataFrame:
    is_unsplit = (
        f"n_ratings <= {Limits.of(active_ratings.sparkSession).history_ratings}"
    )
    longest_first_key = (
        f"{uniform_hash_sql('xxhash64(user_id)')} - shiftleft(n_ratings, 32)"
    )
    return active_ratings.groupBy("movie_id").agg(
        F.count("*").alias("audience"),
        F.expr(f"min(if({is_unsplit}, {longest_first_key}, NULL)) AS leader"),
    )


def _collect_histories(
    active_ratings: DataFrame, users: DataFrame, rater_counts: DataFrame
) -> DataFrame:
    limits = Limits.of(active_ratings.sparkSession)
    n_slices_expr = f"ceil(n_ratings / {limits.history_ratings})"
    sliced_ratings = active_ratings.selectExpr(
        *RATING_COLUMNS, f"pmod(xxhash64(movie_id), {n_slices_expr}) AS slice"
    )
    enriched_ratings = lookup_join(
        sliced_ratings, rater_counts, "movie_id", "left"
    ).fillna({"audience": 1})
    # Put user-level columns in one header row per slice to avoid shuffling them with every rating.
    explode_slices_expr = f"explode(sequence(0L, {n_slices_expr} - 1)) AS slice"
    headers = users.selectExpr(
        "user_id", "mean_rating", f"{n_slices_expr} = 1 AS whole", explode_slices_expr
    )
    item = F.expr("if(whole IS NULL, struct(audience, movie_id, rating), NULL)")
    most_frequent_leader = F.mode(
        F.expr(f"if(audience <= {limits.tile_partners}, leader, NULL)"), True
    )
    packed = (
        stack([enriched_ratings, headers])
        .repartition("user_id", "slice")
        .groupBy("user_id", "slice")
        .agg(
            F.max("mean_rating").alias("mean_rating"),
            F.max("whole").alias("whole"),
            F.sort_array(F.collect_list(item)).alias("items"),
            F.coalesce(most_frequent_leader, F.max("leader"), F.lit(0)).alias("circle"),
        )
    )
    return packed.filter("size(items) > 0").selectExpr(
        "user_id",
        "mean_rating",
        "slice",
        "whole",
        "items.movie_id AS movie_ids",
        "items.rating AS rating_values",
        "items.audience AS audiences",
        "circle",
    )


def centre_histories(histories: DataFrame) -> DataFrame:
    """Mean-centre histories by subtracting the user's mean from each rating."""
    centred = F.transform("rating_values", lambda rating: rating - F.col("mean_rating"))
    return histories.withColumn("rating_values", centred)


def with_target_flag(histories: DataFrame, users: DataFrame | None) -> DataFrame:
    """Add a ``chosen`` flag: true if the ``user_id`` is in ``users``, or if ``users`` is None."""
    if users is None:
        return histories.withColumn("chosen", F.lit(True))
    target_users = checkpoint_lookup_table(
        users.distinct().withColumn("chosen", F.lit(True))
    )
    return lookup_join(histories, target_users, "user_id", "left").fillna(
        {"chosen": False}
    )


def unpack_histories(histories: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode histories into one row per rating."""
    return histories.selectExpr(
        "*", "posexplode(movie_ids) AS (place, movie_id)"
    ).selectExpr(
        *extra_cols,
        "user_id",
        "mean_rating",
        "slice",
        "whole",
        "movie_id",
        "rating_values[place] AS rating",
        "audiences[place] AS audience",
    )
