"""Operations for padding, explaining, comparing and auditing recommendation lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.operators.keyed import lookup_join, stack, union_with_labels, top_per_key
from tastemesh.operators.neighbours import NeighbourModel
from tastemesh.operators.numbering import find_first_free_positions, with_row_number
from tastemesh.operators.ratings import PAIR_KEY
from tastemesh.settings import TOP_N
from tastemesh.sources.workspace import checkpoint


def fill_with_popular(
    users: DataFrame, recommendations: DataFrame, ratings: DataFrame, n: int = TOP_N
) -> DataFrame:
    """Return the fallback (user_id, rank, movie_id) rows that pad each user's list to ``n``.

    Fallbacks are the most rated movies that the user has neither rated nor been recommended.

    Args:
        users: ``user_id`` values to include in addition to those with ratings; may have duplicates.
        recommendations: (user_id, movie_id) of the existing recommendations.
    """
    rater_counts = ratings.groupBy("movie_id").count()
    popularity_ranks = with_row_number(
        rater_counts, [F.desc("count"), "movie_id"], "place"
    ).drop("count")
    excluded = stack(
        [
            ratings.select(PAIR_KEY),
            recommendations.selectExpr(*PAIR_KEY, "true AS listed"),
        ]
    )
    list_sizes = (
        stack([excluded, users])
        .groupBy("user_id")
        .agg(F.count("listed").alias("n_listed"))
    )
    users_to_fill = checkpoint(list_sizes.filter(F.col("n_listed") < n))
    excluded = lookup_join(
        lookup_join(excluded, users_to_fill, "user_id"), popularity_ranks, "movie_id"
    ).select("user_id", "place")
    fallbacks = find_first_free_positions(
        users_to_fill.select("user_id"), checkpoint(excluded), n
    ).join(users_to_fill, "user_id")
    fallbacks = fallbacks.withColumn("rank", F.expr("int(n_listed + turn)")).filter(
        F.col("rank") <= n
    )
    return lookup_join(fallbacks, popularity_ranks, "place").select(
        "user_id", "rank", "movie_id"
    )


def explain_recommendations(
    model: NeighbourModel, recommendations: DataFrame, n_reasons: int = 3
) -> DataFrame:
    """Return the neighbours who contribute most to the score of each ``model.recommend`` row.

    A contribution is the neighbour's similarity times their rating, divided by the movie's total
    weight, so all of a movie's contributions sum to its score.
    """
    recommendations = checkpoint(recommendations)
    votes = model.votes(recommendations, n_reasons).join(recommendations, PAIR_KEY)
    votes = votes.withColumn("contribution", F.expr("similarity * rating / weight"))
    reasons = top_per_key(
        votes, PAIR_KEY, "contribution", "neighbour_id", n_reasons, "reason_no"
    )
    vote_cols = "neighbour_id", "similarity", "rating", "contribution"
    return reasons.select("user_id", "rank", "reason_no", "movie_id", *vote_cols)


def diff_recommendations(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return (user_id, movie_id, change_kind, rank) for each added or removed recommendation."""
    entries = union_with_labels("change_kind", {"removed": before, "added": after})
    agg_exprs = [F.max(name).alias(name) for name in ("change_kind", "rank")]
    pair_counts = entries.groupBy(PAIR_KEY).agg(
        *agg_exprs, F.count("*").alias("n_lists")
    )
    return pair_counts.filter("n_lists = 1").drop("n_lists")


def compute_movie_exposure(recommendations: DataFrame, ratings: DataFrame) -> DataFrame:
    """Count each movie's raters and recommendations: total, top-ranked, already rated, support of 1."""
    return (
        ratings.join(recommendations, PAIR_KEY, "full")
        .groupBy("movie_id")
        .agg(
            F.count("rating").alias("n_raters"),
            F.count("rank").alias("n_listed"),
            F.expr("count_if(rank = 1) AS n_first"),
            F.expr("count_if(rank IS NOT NULL AND rating IS NOT NULL) AS n_seen"),
            F.expr("count_if(support = 1) AS n_single"),
        )
    )
