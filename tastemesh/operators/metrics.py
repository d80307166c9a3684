"""Evaluation metrics for rating predictions and recommendation lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.functions.columns import ranking_key
from tastemesh.operators.keyed import lookup_join, stack
from tastemesh.operators.ratings import PAIR_KEY
from tastemesh.settings import LIKED_RATING_THRESHOLD, TOP_N, RANKING_DECIMALS


def with_error(predictions: DataFrame) -> DataFrame:
    """Add an ``error`` column: the prediction minus the actual rating."""
    return predictions.withColumn("error", F.col("prediction") - F.col("rating"))


def compute_error_metrics(
    predictions: DataFrame, *group_cols: str, expected: DataFrame | None = None
) -> DataFrame:
    """Compute ``n``, ``rmse`` and ``mae`` for each group of predictions.

    Groups listed in ``expected`` get a row even if they have no predictions, with null errors.
    """
    errors = with_error(predictions).select(*group_cols, "error")
    return (
        (errors if expected is None else stack([errors, expected]))
        .groupBy(*group_cols)
        .agg(
            F.count("error").alias("n"),
            F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
            F.avg(F.abs("error")).alias("mae"),
        )
    )


def compute_calibration(predictions: DataFrame, means: DataFrame) -> DataFrame:
    """Compute the count, mean prediction and mean actual rating per nearest half-star bucket.

    ``source`` separates predictions based on ``neighbours`` from the two fallbacks: the
    ``user_mean``, and 0 for an ``unknown_user``. Predictions are not clipped, so those outside the
    rating scale get their own buckets.
    """
    star_bucket = (
        F.floor(ranking_key(F.col("prediction")) / 10**RANKING_DECIMALS * 2 + 0.5) / 2
    )
    source = (
        F.when(F.col("weight") != 0, "neighbours")
        .when(F.isnotnull("mean_rating"), "user_mean")
        .otherwise("unknown_user")
    )
    joined = lookup_join(predictions, means, "user_id", "left")
    return joined.groupBy(source.alias("source"), star_bucket.alias("stars")).agg(
        F.count("*").alias("n"),
        F.avg("prediction").alias("mean_prediction"),
        F.avg("rating").alias("mean_rating"),
    )


def with_baselines(pairs: DataFrame, train: DataFrame) -> DataFrame:
    """Add the training ``global_mean``, ``user_mean`` and ``movie_mean``, and a ``known_user`` flag.

    Unknown users and movies fall back to the global mean.
    """
    baselines = pairs.withColumn("global_mean", train.agg(F.avg("rating")).scalar())
    for entity in ("user", "movie"):
        means = train.groupBy(f"{entity}_id").agg(
            F.avg("rating").alias(f"{entity}_mean")
        )
        baselines = lookup_join(baselines, means, f"{entity}_id", "left")
    return baselines.withColumns(
        {
            "known_user": F.isnotnull("user_mean"),
            "user_mean": F.coalesce("user_mean", "global_mean"),
            "movie_mean": F.coalesce("movie_mean", "global_mean"),
        }
    )


def get_relevant_pairs(validation: DataFrame) -> DataFrame:
    """Return the held-out (user, movie) pairs rated at or above ``LIKED_RATING_THRESHOLD``."""
    return validation.filter(F.col("rating") >= LIKED_RATING_THRESHOLD).select(PAIR_KEY)


def compute_ranking_metrics(
    recommendations: DataFrame, validation: DataFrame, n: int = TOP_N
) -> DataFrame:
    """Return one row with precision and recall at ``n``, over users with at least one liked movie.

    A user without recommendations still counts against precision and recall.
    """
    flagged_pairs = [
        get_relevant_pairs(validation).withColumn("liked", F.lit(True)),
        recommendations.select(*PAIR_KEY, F.lit(True).alias("listed")),
    ]
    pairs = (
        stack(flagged_pairs)
        .groupBy(PAIR_KEY)
        .agg(F.expr("max(liked) liked"), F.expr("max(listed) listed"))
    )
    user_counts = pairs.groupBy("user_id").agg(
        F.count("liked").alias("n_liked"),
        F.count("listed").alias("n_listed"),
        F.expr("count_if(liked AND listed) AS n_hits"),
    )
    return user_counts.filter("n_liked > 0").selectExpr(
        "count(*) AS n_users",
        "count_if(n_listed > 0) AS n_served",
        "coalesce(sum(n_hits), 0) AS n_hits",
        f"try_divide(sum(n_hits), {n} * count(*)) AS precision_at_{n}",
        f"try_divide(sum(n_hits), sum(n_liked)) AS recall_at_{n}",
    )
