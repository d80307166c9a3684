"""Positive-unlabelled (PU) learning: train a linear classifier without negative examples.

The unlabelled examples are a mixture in which a fraction ``prior`` is positive. The loss on the
negatives is therefore the loss on the mixture minus ``prior`` times the loss on the known
positives, with both treated as negatives (du Plessis, Niu and Sugiyama, 2015). Overfitting can make
that estimate negative, so it is clamped at zero (Kiryo et al., 2017).

With the logistic loss, this risk is the maximum of two convex functions, and Newton's method
minimises it in about six passes. Each pass scans every example and returns only aggregates.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemesh.functions.arrays import to_matrix
from tastemesh.operators.keyed import union_with_labels
from tastemesh.operators.reduction import PARTIAL_SUMS_SCHEMA, tree_sum

# The L2 penalty is RIDGE / sqrt(number of positives), so it scales with the noise in the weights.
RIDGE = 0.02

_INTERCEPT_RIDGE = 1e-6
_TOLERANCE = 1e-6
_MAX_NEWTON_STEPS = 50
_MAX_STEP_HALVINGS = 10
_BISECTION_STEPS = 40
_SCORE_BINS = 1_000
_PRIOR_BOUND_DELTA = 0.1


@dataclass(frozen=True)
class LinearClassifier:
    """A logistic model: feature weights followed by the intercept, and the assumed class ``prior``.

    If ``weights`` is empty, the model predicts the prior for every example.
    """

    prior: float
    weights: Sequence[float] = ()

    def chance(self, features: Column) -> Column:
        """Return the probability that an example is positive."""
        if not self.weights:
            return F.lit(self.prior)
        products = F.zip_with(
            features, F.lit(list(self.weights[:-1])), lambda x, w: x * w
        )
        return 1 / (
            1
            + F.exp(
                -F.aggregate(products, F.lit(self.weights[-1]), lambda acc, x: acc + x)
            )
        )


def train_pu_classifier(
    positives_df: DataFrame,
    unlabelled_df: DataFrame,
    prior: float | None = None,
    ridge: float = RIDGE,
) -> LinearClassifier:
    """Minimise the non-negative PU risk over all rows of two materialised ``features`` tables.

    The class ``prior`` is estimated if not given. Rows are not deduplicated. The model always
    predicts 0 if there are no positives, and 1 if there are only positives.
    """
    training_data = _TrainingData(positives_df, unlabelled_df)
    if not training_data.n_positives or not training_data.n_unlabelled:
        return LinearClassifier(float(training_data.n_positives > 0))
    if prior is None:
        prior = _estimate_prior(positives_df, unlabelled_df, ridge)

    def compute_non_negative_risk(weights: np.ndarray) -> list[np.ndarray]:
        pos_loss, pos_as_neg_loss, unlabelled_loss = training_data.losses(weights)
        return [
            prior * pos_loss,
            prior * pos_loss + unlabelled_loss - prior * pos_as_neg_loss,
        ]

    return LinearClassifier(
        prior, _minimise_risk(compute_non_negative_risk, training_data.penalty(ridge))
    )


def _estimate_prior(
    positives_df: DataFrame, unlabelled_df: DataFrame, ridge: float
) -> float:
    """Fit a positive-vs-unlabelled scorer on half the positives; estimate the prior on the rest."""
    is_train = F.xxhash64("features") < 0
    splits = [
        _TrainingData(positives_df.filter(condition), unlabelled_df)
        for condition in (is_train, ~is_train)
    ]
    splits = [split for split in splits if split.n_positives]

    def compute_pos_vs_unlabelled_risk(weights: np.ndarray) -> list[np.ndarray]:
        pos_loss, _, unlabelled_loss = splits[0].losses(weights)
        return [pos_loss + unlabelled_loss]

    scorer = LinearClassifier(
        0.5, _minimise_risk(compute_pos_vs_unlabelled_risk, splits[0].penalty(ridge))
    )
    return splits[-1].best_bin_prior(scorer)


class _TrainingData:
    """The positive and unlabelled examples, with the aggregations that training runs over them.

    A function of the weights is represented by its second-order *expansion*, ``[[value, gradient],
    [gradient, Hessian]]``, so functions can be added and scaled as matrices.
    """

    def __init__(self, positives_df: DataFrame, unlabelled_df: DataFrame):
        dfs_by_label = {
            True: positives_df.select("features"),
            False: unlabelled_df.select("features"),
        }
        self._rows = union_with_labels("positive", dfs_by_label)
        self._n_tasks = self._rows.rdd.getNumPartitions()
        self.n_positives, self.n_unlabelled, self.width = self._rows.selectExpr(
            "count_if(positive)", "count_if(NOT positive)", "max(size(features)) + 1"
        ).first()

    def penalty(self, ridge: float) -> np.ndarray:
        """Return each weight's L2 coefficient, which multiplies ``weight**2 / 2`` in the risk."""
        return np.array(
            [ridge / self.n_positives**0.5] * (self.width - 1) + [_INTERCEPT_RIDGE]
        )

    def losses(self, weights: np.ndarray) -> np.ndarray:
        """Return the expansions of three mean logistic losses.

        In order: positives treated as positive, positives treated as negative, and unlabelled
        examples treated as negative.
        """
        size = self.width + 1

        def sum_partition_losses(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((3, size, size))
            for batch in filter(len, batches):
                inputs = np.column_stack(
                    [to_matrix(batch["features"]), np.ones(len(batch))]
                )
                is_positive = np.asarray(batch["positive"])
                subsets = (
                    -inputs[is_positive],
                    inputs[is_positive],
                    inputs[~is_positive],
                )
                sums += [_softplus_sum(subset, weights) for subset in subsets]
            partition_id = TaskContext.get().partitionId()
            yield pa.record_batch({"place": [partition_id], "share": [sums.ravel()]})

        sums = tree_sum(
            self._rows.mapInArrow(sum_partition_losses, PARTIAL_SUMS_SCHEMA),
            self._n_tasks,
        )
        counts = np.array([self.n_positives, self.n_positives, self.n_unlabelled])
        return sums.reshape(3, size, size) / counts[:, None, None]

    def best_bin_prior(self, scorer: LinearClassifier) -> float:
        """Estimate the positive fraction of the unlabelled data by best bin (Garg et al., 2021).

        If only positives score above some threshold, unlabelled examples exceed it ``prior`` times
        as often as positives do. The chosen threshold minimises the upper bound on that ratio.

        Overestimating the prior causes false positives, whereas underestimating it only scales the
        probabilities down. The ratio is therefore reduced by its sampling margin.
        """
        score_bin = F.floor(scorer.chance(F.col("features")) * _SCORE_BINS).alias("bin")
        bin_counts = (
            self._rows.groupBy(score_bin)
            .agg(F.count_if("positive"), F.count("*"))
            .collect()
        )
        _, cum_positives, cum_total = np.cumsum(
            sorted(bin_counts, reverse=True), axis=0
        ).T
        has_positives = cum_positives > 0
        positive_rate = cum_positives[has_positives] / self.n_positives
        unlabelled_rate = (cum_total - cum_positives)[has_positives] / self.n_unlabelled
        sample_sizes = self.n_positives, self.n_unlabelled
        margin = sum(
            math.sqrt(math.log(4 / _PRIOR_BOUND_DELTA) / (2 * n)) for n in sample_sizes
        )
        best_bin = np.argmin((unlabelled_rate + margin) / positive_rate)
        return min(
            float(unlabelled_rate[best_bin] / (positive_rate[best_bin] + margin)), 1.0
        )


def _softplus_sum(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the second-order expansion of the sum of ``log(1 + exp(inputs @ weights))``."""
    logits = inputs @ weights
    losses = np.logaddexp(0, logits)
    probs = np.exp(logits - losses)
    return _pack_expansion(
        losses.sum(), probs @ inputs, inputs.T * (probs - probs**2) @ inputs
    )


def _pack_expansion(
    value: float, gradient: np.ndarray, hessian: np.ndarray
) -> np.ndarray:
    return np.block([[value, gradient], [gradient[:, None], hessian]])


def _minimise_risk(risk_fn: Callable, penalty: np.ndarray) -> list[float]:
    """Find the weights that minimise the L2-regularised maximum of one or two convex risks."""

    def compute_regularised_risks(point: np.ndarray) -> np.ndarray:
        return risk_fn(point) + _pack_expansion(
            penalty @ point**2 / 2, penalty * point, np.diag(penalty)
        )

    weights = np.zeros(len(penalty))
    expansions = compute_regularised_risks(weights)
    for _ in range(_MAX_NEWTON_STEPS):
        risk, (step, predicted_risk) = expansions[:, 0, 0].max(), _newton_step(
            expansions
        )
        if risk - predicted_risk < _TOLERANCE:
            break
        line_search_points = (
            weights + step / 2**halvings for halvings in range(_MAX_STEP_HALVINGS)
        )
        trials = (
            (point, compute_regularised_risks(point)) for point in line_search_points
        )
        accepted_trial = next(
            (trial for trial in trials if trial[1][:, 0, 0].max() < risk), None
        )
        if accepted_trial is None:
            break
        weights, expansions = accepted_trial
    return weights.tolist()


def _newton_step(expansions: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the step that minimises the maximum of the quadratic models, and that minimum.

    This is the Newton step of a convex combination of the two models, found by bisection.
    """
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        alpha = (low + high) / 2
        combined = alpha * expansions[0] + (1 - alpha) * expansions[-1]
        step = -np.linalg.solve(combined[1:, 1:], combined[0, 1:])
        values = [
            e[0, 0] + (e[0, 1:] + step @ e[1:, 1:] / 2) @ step for e in expansions
        ]
        low, high = (alpha, high) if values[0] > values[-1] else (low, alpha)
    return step, max(values)
