"""Tests for the toxicity model: normalised probabilities, held-out accuracy, and edge cases."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tastemesh.llm import queries
from tastemesh.llm.kneser_ney import ClassModels
from tastemesh.llm.toxicity import ToxicityModel
from tests.conftest import get_dataset_dir
from tests.llm import corpus
from tests.llm.plain_kneser_ney import ReferenceModels

LABELS_SCHEMA = "doc_id long, toxic int"

# Synthetic insults. The last is a bigram whose words are non-toxic on their own.
INSULTS = ["Grobnik!", "snarfle", "wet turnip"]


def example(doc_id: int) -> str:
    rng = random.Random(doc_id)
    words = [*corpus.generate_text(doc_id, 40).split(), "wet", "w1", "turnip"]
    for _ in range(2 * (doc_id % 4 == 0)):
        words.insert(rng.randrange(40), INSULTS[doc_id % 3])
    return " ".join(words)


def collect_scores(model, documents_df):
    return documents_df.select(
        "doc_id", "text", model.score(F.col("text")).alias("chance")
    ).collect()


@pytest.fixture(scope="module")
def model(spark):
    documents_df = corpus.documents(spark, [(n, example(n)) for n in range(600)])
    labels_df = corpus.table(
        spark, [(n, int(n % 4 == 0)) for n in range(600)], LABELS_SCHEMA
    )
    return ToxicityModel.fit(documents_df, labels_df, examples_per_class=300)


def test_flags_toxic_words_and_phrases_in_unseen_documents(spark, model):
    unseen_df = corpus.documents(spark, [(n, example(n)) for n in range(1_000, 1_120)])
    flagged_ids = {
        row.doc_id for row in collect_scores(model, unseen_df) if row.chance >= 0.5
    }
    assert flagged_ids == set(range(1_000, 1_120, 4))


def test_flags_unseen_inflections_by_stem(spark, model):
    (row,) = collect_scores(
        model, corpus.documents(spark, [(1, "w1 w2 grobniks w3 w1 snarfling")])
    )
    assert row.chance > 0.5


def test_common_words_stay_neutral_under_class_imbalance(spark):
    def make_text(doc_id: int) -> str:
        insults = [f"w{doc_id % 19 + 1} snarfle w{doc_id % 17 + 1} snarfle"] * (
            doc_id % 25 == 0
        )
        return " ".join([corpus.generate_text(doc_id, 150, vocabulary=20), *insults])

    documents_df = corpus.documents(spark, [(n, make_text(n)) for n in range(1_200)])
    labels_df = corpus.table(
        spark, [(n, int(n % 25 == 0)) for n in range(1_000)], LABELS_SCHEMA
    )
    model = ToxicityModel.fit(documents_df, labels_df)
    clean_logp, toxic_logp = ClassModels(*model.models.value).token_logs
    # Only the insult's stem separates the classes; its suffix only ever follows that stem.
    assert (
        np.count_nonzero(
            np.abs(toxic_logp - clean_logp - np.median(toxic_logp - clean_logp)) > 0.01
        )
        == 1
    )
    flagged_ids = {
        row.doc_id for row in collect_scores(model, documents_df) if row.chance >= 0.5
    }
    assert flagged_ids == set(range(0, 1_200, 25))


def test_probabilities_sum_to_one_for_each_class_and_context(model):
    class_models = ClassModels(*model.models.value)
    tokens = np.arange(len(class_models.vocabulary) + 1)
    assert len(class_models.pairs) and len(class_models.vocabulary) > 800
    for context in [
        0,
        len(class_models.vocabulary),
        *(class_models.pairs // len(tokens)),
    ]:
        logp = class_models.log_probabilities(np.full_like(tokens, context), tokens)
        assert np.exp(logp).sum(axis=1) == pytest.approx([1, 1])


def test_likelihoods_match_reference_implementation(spark):
    examples = [(int(n % 4 == 0), example(n)) for n in range(400)] + [
        (0, ""),
        (1, "¡Éclair…"),
    ]
    reference = ReferenceModels(examples)
    class_models = ClassModels.fit(
        corpus.table(spark, examples, "label int, text string"), reference.sizes
    )
    assert len(class_models.vocabulary) == len(reference.vocabulary)
    assert (
        len(class_models.pairs)
        == sum(weight > 0 for weight in reference.pair_trust.values())
        > 2
    )
    texts = [
        *map(example, range(990, 1_010)),
        "",
        "wet turnip",
        "neverseen grobniks ÉCLAIR ...",
    ]
    expected = [
        [reference.mean_log_likelihood(label, text) for text in texts]
        for label in (0, 1)
    ]
    assert class_models.log_likelihoods(pa.array(texts)) == pytest.approx(
        np.array(expected), rel=1e-9
    )


def test_model_fitted_on_empty_corpus_scores_zero(spark, odd, nothing):
    model = ToxicityModel.fit(
        nothing, corpus.table(spark, [(1, 0), (2, 1)], LABELS_SCHEMA)
    )
    assert {row.chance for row in collect_scores(model, odd)} == {0.0}


def test_edge_case_rows_are_scored_by_text_and_retained(model, odd, nothing):
    rows = collect_scores(model, odd)
    assert all(0 <= row.chance < 0.5 for row in rows)
    assert len({(row.text or "", row.chance) for row in rows}) == len(
        {r.text or "" for r in rows}
    )
    assert corpus.collect_sorted_rows(
        model.without_toxic(odd)
    ) == corpus.collect_sorted_rows(odd)
    assert model.without_toxic(nothing).isEmpty()


@pytest.mark.parametrize(
    "labels, expected",
    [
        ([], 0.0),
        ([(1, 0), (4, None), (None, 1), (7, 5), (2, 1)], 0.0),
        ([(1, 0), (1, 1)], 1.0),
    ],
)
def test_falls_back_to_class_prior_with_fewer_than_two_classes(
    spark, odd, labels, expected
):
    model = ToxicityModel.fit(odd, corpus.table(spark, labels, LABELS_SCHEMA))
    assert {row.chance for row in collect_scores(model, odd)} == {expected}


def test_training_on_edge_case_rows(spark, odd):
    labels = [(-20, 1), (-17, 0), (900, 0), (900, 0), (901, 0), (22, 0), (25, 0)]
    model = ToxicityModel.fit(odd, corpus.table(spark, labels, LABELS_SCHEMA))
    assert all(0 <= row.chance < 0.5 for row in collect_scores(model, odd))


def test_generalises_from_small_training_set(spark, medium_dir):
    data_dir = get_dataset_dir("sf0.1")
    labels = dict(corpus.read_stored_rows(data_dir, "labels", "doc_id", "toxic"))
    train_df = queries.read_documents(spark, medium_dir)
    unseen_df = queries.read_documents(spark, data_dir).join(train_df, "text", "anti")
    rows = collect_scores(queries.toxicity_model(spark, medium_dir), unseen_df)
    toxic_preds, clean_preds = (
        [r.chance >= 0.5 for r in rows if labels.get(r.doc_id) == k] for k in (1, 0)
    )
    assert np.mean(toxic_preds) >= 0.7 and np.mean(clean_preds) <= 0.015


def test_held_out_accuracy_on_provided_corpus(spark):
    data_dir = get_dataset_dir("sf0.1")
    labels = dict(corpus.read_stored_rows(data_dir, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    toxic_preds, clean_preds = (
        [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        for label in (1, 0)
    )
    # Some texts labelled toxic are junk with no toxic words, so recall cannot reach 1.
    assert np.mean(toxic_preds) >= 0.9 and np.mean(clean_preds) <= 0.01
