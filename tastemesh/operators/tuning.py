"""Validation error by neighbourhood size, computed exactly or estimated from a sample."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.functions.columns import ranking_key, stable_hash
from tastemesh.operators.histories import build_means_and_histories
from tastemesh.operators.keyed import create_label_table, lookup_join, stack
from tastemesh.operators.metrics import compute_error_metrics
from tastemesh.operators.neighbours import NeighbourModel
from tastemesh.operators.similarity import Comparison
from tastemesh.settings import MIN_OVERLAP, NEIGHBOURHOOD_SIZES
from tastemesh.sources.workspace import checkpoint, checkpoint_with

_STANDARD_ERRORS = 4


def compute_error_curve(
    model: NeighbourModel,
    validation: DataFrame,
    sizes: Sequence[int] = NEIGHBOURHOOD_SIZES,
) -> DataFrame:
    """Return (k, n, rmse, mae) over all validation ratings for each neighbourhood size."""
    expected = create_label_table(validation.sparkSession, "k", sizes)
    return compute_error_metrics(
        model.predict_by_size(validation, sizes), "k", expected=expected
    )


def select_best_k(curve: DataFrame) -> int:
    """Return the ``k`` with the lowest RMSE, or the smallest on a tie or if every RMSE is null."""
    return curve.orderBy(ranking_key(F.col("rmse")).asc_nulls_last(), "k").first()["k"]


def estimate_error_curve(
    train: DataFrame,
    validation: DataFrame,
    sizes: Sequence[int] = NEIGHBOURHOOD_SIZES,
    tolerance: float = 0.01,
    relative_stddev: float = 0.5,
) -> DataFrame:
    """Estimate (k, rmse) from sampled users, within a relative ``tolerance`` of the exact curve.

    The error of the user-mean baseline is cheap, so it is computed exactly. Only the neighbour
    model's difference from that baseline is estimated. Users are sampled in proportion to their
    number of validation ratings, and neighbours are computed only for sampled users. The sample
    grows until four standard errors fall within the tolerance, and each iteration processes only
    the newly added users. See ``compute_error_curve`` for the exact version.

    Args:
        relative_stddev: Initial estimate of the standard deviation of the per-rating difference in
            squared error from the baseline, as a fraction of the mean squared error. Together with
            ``tolerance``, it determines the initial sample size.
    """
    means, histories = build_means_and_histories(train)
    user_stats, baseline_sse, n_ratings, n_eligible = checkpoint_with(
        lookup_join(validation, means, "user_id", "left")
        .groupBy("user_id")
        .agg(
            F.expr("sum(pow(coalesce(mean_rating, 0) - rating, 2)) AS plain"),
            F.expr("count(*) AS n"),
            F.expr(f"count_if(n_ratings >= {MIN_OVERLAP}) AS n_open"),
        ),
        *(f"coalesce(sum({name}), 0)" for name in ("plain", "n", "n_open")),
    )
    # Taking the square root halves the relative error, so the MSE gets twice the RMSE tolerance.
    margin = 2 * tolerance / _STANDARD_ERRORS
    prev_rate = 0.0
    rate = (relative_stddev / margin) ** 2 / max(n_eligible, 1)
    sample_errors = []
    sampling_key = F.try_divide(stable_hash(F.col("user_id")) / 2**32, "n_open")
    while True:
        sampled_users = user_stats.filter(
            (prev_rate <= sampling_key) & (sampling_key < rate)
        ).select("user_id")
        neighbour_lists = Comparison(histories, users=sampled_users).neighbour_lists(
            max(sizes)
        )
        model = NeighbourModel(means, histories, neighbour_lists, max(sizes))
        predictions = model.predict_by_size(
            lookup_join(validation, sampled_users, "user_id"), sizes
        )
        sse = F.expr("sum(pow(prediction - rating, 2)) AS squares")
        sample_errors.append(checkpoint(predictions.groupBy("user_id", "k").agg(sse)))
        weighted_deltas = (
            stack(sample_errors)
            .join(user_stats, "user_id")
            .withColumn("chance", F.least(F.lit(1.0), F.col("n_open") * rate))
            .selectExpr("k", "chance", "(squares - plain) / chance AS change")
        )
        curve, n_over_tolerance = checkpoint_with(
            stack([weighted_deltas, create_label_table(train.sparkSession, "k", sizes)])
            .groupBy("k")
            .agg(
                (F.expr("coalesce(sum(change), 0)") + baseline_sse).alias("squares"),
                F.expr("sqrt(sum((1 - chance) * change * change)) AS standard_error"),
            ),
            f"count_if(standard_error > {margin} * squares)",
        )
        if rate >= 1 or not n_over_tolerance:
            rmse = F.sqrt(
                F.try_divide(F.greatest("squares", F.lit(0.0)), F.lit(n_ratings))
            )
            return curve.select("k", rmse.alias("rmse"))
        prev_rate, rate = rate, 4 * rate
