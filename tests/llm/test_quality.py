"""Tests for positive-unlabelled (PU) learning and document quality scoring.

Training is checked against a reference risk function, and scoring against held-out labels.
"""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tastemesh.llm import pu_learning, queries
from tastemesh.llm.quality import QualityModel
from tastemesh.llm.text_features import N_FEATURES, extract_features
from tastemesh.sources.tables import get_table_path
from tastemesh.sources.workspace import checkpoint
from tests.conftest import get_dataset_dir
from tests.llm import corpus


def create_features_df(spark, features: np.ndarray):
    return checkpoint(
        spark.createDataFrame(pa.table({"features": list(features)})).repartition(2)
    )


def generate_mixture(
    n_positives: int, n_unlabelled: int, prior: float, n_features: int
) -> tuple:
    """Sample two Gaussians, returning positives, unlabelled points and the latter's true labels."""
    rng = np.random.default_rng(0)
    is_positive = np.arange(n_unlabelled) < prior * n_unlabelled
    unlabelled = rng.normal(size=(n_unlabelled, n_features))
    unlabelled[~is_positive, 0] -= 6
    return rng.normal(size=(n_positives, n_features)), unlabelled, is_positive


def compute_risk_terms(
    weights, positives, unlabelled, prior: float, ridge: float
) -> tuple[float, float]:
    """Return the L2-regularised positive-class risk and the estimated negative-class risk."""
    positive_logits, unlabelled_logits = (
        x @ weights[:-1] + weights[-1] for x in (positives, unlabelled)
    )
    penalty = ridge / np.sqrt(len(positives)) * weights[:-1] @ weights[:-1] / 2
    negative_risk = (
        np.logaddexp(0, unlabelled_logits).mean()
        - prior * np.logaddexp(0, positive_logits).mean()
    )
    return prior * np.logaddexp(0, -positive_logits).mean() + penalty, negative_risk


@pytest.mark.parametrize("prior", [0.3, 0.8])
def test_recovers_prior_and_classes_without_negative_labels(spark, prior):
    positives, unlabelled, is_positive = generate_mixture(2_000, 8_000, prior, 3)
    unlabelled_df = create_features_df(spark, unlabelled)
    classifier = pu_learning.train_pu_classifier(
        create_features_df(spark, positives), unlabelled_df
    )
    assert 0.93 * prior < classifier.prior < prior
    logits = unlabelled @ classifier.weights[:-1] + classifier.weights[-1]
    assert np.mean((logits > 0) == is_positive) > 0.99
    probabilities = unlabelled_df.select(
        classifier.chance(F.col("features"))
    ).toArrow()[0]
    assert np.sort(probabilities) == pytest.approx(np.sort(1 / (1 + np.exp(-logits))))


def test_negative_class_risk_stays_non_negative_when_overfitting(spark):
    positives, unlabelled, _ = generate_mixture(25, 300, 0.6, 12)
    train_dfs = create_features_df(spark, positives), create_features_df(
        spark, unlabelled
    )
    weights = np.array(
        pu_learning.train_pu_classifier(*train_dfs, prior=0.6, ridge=0.02).weights
    )

    def compute_risks(candidate_weights: np.ndarray) -> tuple[float, float]:
        positive_risk, negative_risk = compute_risk_terms(
            candidate_weights, positives, unlabelled, 0.6, 0.02
        )
        return positive_risk + max(negative_risk, 0), positive_risk + negative_risk

    non_negative_risk, unbiased_risk = compute_risks(weights)
    assert non_negative_risk == pytest.approx(unbiased_risk, abs=1e-4)
    perturbations = np.random.default_rng(1).normal(0, 0.01, (300, len(weights)))
    perturbed_risks = np.array(
        [compute_risks(weights + delta) for delta in perturbations]
    )
    assert perturbed_risks[:, 0].min() > non_negative_risk - 1e-5
    assert perturbed_risks[:, 1].min() < unbiased_risk - 1e-3


def test_features_are_independent_of_batching():
    texts = [text or "" for _, text in corpus.make_edge_case_texts()]
    batched = extract_features(pa.array(texts))
    assert batched.shape == (len(texts), N_FEATURES) and np.isfinite(batched).all()
    assert (
        batched == np.vstack([extract_features(pa.array([text])) for text in texts])
    ).all()


def test_held_out_documents_meet_per_class_recall(spark):
    data_dir = get_dataset_dir("sf0.1")
    labels = dict(corpus.read_stored_rows(data_dir, "labels", "doc_id", "quality"))
    rows = queries.quality_scores(spark, data_dir).collect()
    assert len(rows) == len(corpus.read_stored_rows(data_dir, "documents", "doc_id"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for label, min_recall in (0, 0.93), (1, 0.99):
        class_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in class_rows]) >= min_recall


def test_held_out_labels_do_not_leak_into_scores(spark, small_dir, tmp_path):
    scores = corpus.collect_sorted_rows(queries.quality_scores(spark, small_dir))
    held_out = {doc_id for doc_id, is_held_out, *_ in scores if is_held_out}
    labels = corpus.read_stored_rows(small_dir, "labels", "doc_id", "quality")
    flipped = [{"doc_id": i, "quality": label ^ (i in held_out)} for i, label in labels]
    pq.write_table(pa.Table.from_pylist(flipped), tmp_path / "labels.parquet")
    documents = pq.read_table(get_table_path(small_dir, "documents"))
    pq.write_table(documents, tmp_path / "documents.parquet")
    new_scores = corpus.collect_sorted_rows(
        queries.quality_scores(spark, str(tmp_path))
    )
    assert [row[2] for row in new_scores] == pytest.approx([row[2] for row in scores])


def test_edge_case_scores_depend_only_on_full_text(spark, odd):
    # Synthetic low-quality documents.
    junk = [
        (1_000 + n, corpus.generate_text(n, 40).upper().replace(" ", "$$$ "))
        for n in range(30)
    ]
    documents = checkpoint(odd.union(corpus.documents(spark, junk)))
    trusted = odd.select("doc_id").union(spark.range(5_000, 5_003))
    model = QualityModel.fit(documents, trusted)
    scores = corpus.collect_sorted_rows(model.corpus_scores())
    assert scores == corpus.collect_sorted_rows(
        documents.select("doc_id", model.score(F.col("text")))
    )
    assert len(scores) == documents.count() and all(
        0 <= score <= 1 for _, score in scores
    )
    assert corpus.collect_sorted_rows(
        model.without_poor(documents)
    ) == corpus.collect_sorted_rows(odd)
    text_with_junk_suffix = F.lit(
        f"{corpus.generate_text(0, 2_000)} {' '.join(text for _, text in junk * 40)}"
    )
    assert spark.range(1).select(model.score(text_with_junk_suffix)).first()[0] < 0.3


def test_scores_are_zero_without_trusted_documents(odd, nothing):
    scores = QualityModel.fit(odd, nothing).corpus_scores().collect()
    assert [row.score for row in scores] == [0] * odd.count()
    assert QualityModel.fit(nothing, odd).corpus_scores().isEmpty()
