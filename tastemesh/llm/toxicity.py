"""Toxicity scoring from the per-token log-likelihood ratio of toxic and non-toxic language models."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemesh.llm.kneser_ney import ClassModels
from tastemesh.llm.staging import materialize_to_parquet
from tastemesh.llm.words import split_text_column, text_or_empty

THRESHOLD = 0.5
EXAMPLES_PER_CLASS = 5_000

# Margins beyond this many nats per token are log-scaled so short texts do not dominate calibration.
_MARGIN_SCALE = 0.01
_NEWTON_STEPS = 100
_RIDGE = 1e-6


@dataclass(frozen=True)
class ToxicityModel:
    """Class-conditional Kneser-Ney models whose margin is calibrated with Platt scaling.

    The margin is a text's toxic minus non-toxic log-likelihood, each normalised by token count.
    Scores depend only on the text, so duplicate rows get the same score. Null text is treated as
    empty, and empty text has a single end-of-text token. Even a very long text is scored by a
    single task, in time and memory linear in its length.
    """

    models: Broadcast | None
    toxic_share: float
    slope: float = 0.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        examples_per_class: int = EXAMPLES_PER_CLASS,
    ) -> "ToxicityModel":
        """Train on the documents labelled 0 or 1 in ``labels`` (doc_id, toxic).

        Other labels and null ids are ignored. A document with both labels is treated as toxic, and
        training texts are deduplicated. With fewer than two classes, the model predicts a
        constant: the fraction of toxic labels, or 0 if there are no labels or documents.

        Args:
            examples_per_class: maximum training sample size per class, sampled by hashing the id.
        """
        labels = labels.select("doc_id", F.col("toxic").cast("int")).filter(
            "toxic IN (0, 1)"
        )
        labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("label"))
        labels = materialize_to_parquet(
            labels.join(documents.select("doc_id"), "doc_id", "semi"), "labels"
        )
        class_counts = _count_by_class(labels)
        toxic_share = class_counts[1] / max(sum(class_counts), 1)
        if not all(class_counts):
            return cls(None, toxic_share)

        examples = materialize_to_parquet(
            _sample_per_class(documents, labels, examples_per_class), "examples"
        )
        sample_counts = _count_by_class(examples)
        class_models = ClassModels.fit(examples, sample_counts)
        models = documents.sparkSession.sparkContext.broadcast(tuple(class_models))
        scored = examples.select(
            "label", _predict_margin(models, F.col("text")).alias("margin")
        ).toArrow()
        scored = scored.sort_by([("margin", "ascending"), ("label", "ascending")])
        y = scored["label"].to_numpy()
        weights = np.divide(class_counts, sample_counts)[y]
        scaled_margins = np.arcsinh(scored["margin"].to_numpy() / _MARGIN_SCALE)
        return cls(
            models,
            toxic_share,
            *_fit_platt_scaling(scaled_margins, y, weights / weights.mean()),
        )

    def score(self, text: Column) -> Column:
        """Return the probability that a text would be labelled toxic."""
        if self.models is None:
            return F.lit(self.toxic_share)
        scaled_margin = F.asinh(_predict_margin(self.models, text) / _MARGIN_SCALE)
        return 1 / (1 + F.exp(-self.slope * scaled_margin - self.intercept))

    def without_toxic(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows whose text scores below ``threshold``, preserving all columns."""
        return documents.filter(self.score(F.col("text")) < threshold)


def _count_by_class(labelled_df: DataFrame) -> list[int]:
    return list(
        labelled_df.agg(*(F.count_if(F.col("label") == k) for k in (0, 1))).first()
    )


def _sample_per_class(
    documents: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    """Return distinct (label, text) rows for up to ``max_per_class`` ids per class, one text per id."""
    non_toxic_ids, toxic_ids = (
        labels.filter(F.col("label") == k)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_per_class)
        for k in (0, 1)
    )
    texts = documents.select("doc_id", text_or_empty())
    grouped = texts.join(F.broadcast(non_toxic_ids.union(toxic_ids)), "doc_id").groupBy(
        "doc_id", "label"
    )
    examples = grouped.agg(F.make_valid_utf8(F.max("text")).alias("text"))
    return examples.select("label", "text").distinct()


def _predict_margin(models: Broadcast, text: Column) -> Column:
    @F.arrow_udf("double")
    def margin_udf(texts: pa.Array) -> pa.Array:
        class_models = ClassModels(*models.value)
        non_toxic_ll, toxic_ll = np.hstack(
            [class_models.log_likelihoods(batch) for batch in split_text_column(texts)]
        )
        return pa.array(toxic_ll - non_toxic_ll)

    return margin_udf(F.make_valid_utf8(text))


def _fit_platt_scaling(
    margins: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> list[float]:
    """Fit the Platt scaling slope and intercept. Smoothed targets keep both finite."""
    n_toxic = labels.sum()
    n_non_toxic = (1 - labels).sum()
    targets = np.where(labels, (n_toxic + 1) / (n_toxic + 2), 1 / (n_non_toxic + 2))
    inputs = np.column_stack([margins, np.ones(len(margins))])

    def loss(coef: np.ndarray) -> float:
        logits = inputs @ coef
        return (
            weights @ (np.logaddexp(0, logits) - targets * logits)
            + _RIDGE * coef @ coef / 2
        )

    coef = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = np.exp(-np.logaddexp(0, -inputs @ coef))
        gradient = inputs.T @ (weights * (probs - targets)) + _RIDGE * coef
        hessian = (
            inputs.T * (weights * probs * (1 - probs))
        ) @ inputs + _RIDGE * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        candidates = (coef - step / 2**halvings for halvings in range(30))
        next_coef = next(
            (candidate for candidate in candidates if loss(candidate) < loss(coef)),
            None,
        )
        if next_coef is None:
            break
        coef = next_coef
    return coef.tolist()
