"""Tests that texts larger than a task's block size are processed without truncation."""

import os
import time

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tastemesh.llm import fingerprints, queries
from tastemesh.llm.language_model import TrigramModel
from tastemesh.llm.lexical_search import LexicalIndex
from tastemesh.llm.secret_scan import find_secrets, redact_secrets
from tastemesh.llm.sharding import assign_shards
from tastemesh.llm.substrings import remove_repeated_passages
from tastemesh.llm.text_features import text_features
from tastemesh.llm.words import BLOCK_BYTES
from tests.llm import corpus

N_WORDS = 120_000
BODY = corpus.generate_text(1, N_WORDS, 10**9).replace(
    "w", "aratherlongwordtofillmanybytes"
)
ENDING = corpus.generate_text(2, 30).replace("w", "end")

# The token is a fake test credential.
LONG = f"{BODY} token=madeup123 {ENDING}"
TEXTS = [(1, ENDING), (2, LONG), (3, "é")]


@pytest.fixture(scope="module")
def documents(spark):
    assert len(BODY) > BLOCK_BYTES
    return corpus.documents(spark, TEXTS)


def get_long_text_row(df, *columns):
    (row,) = df.filter("doc_id = 2").selectExpr(*columns).collect()
    return tuple(row)


def test_toxicity_and_quality_include_end_of_text(spark, documents, small_dir):
    texts = corpus.table(spark, [(LONG,), (BODY,)], "text string")
    score = queries.toxicity_model(spark, small_dir).score(F.col("text"))
    full, body = texts.select(score, text_features(F.col("text"))).collect()
    assert (
        full[0] == pytest.approx(body[0], abs=0.01)
        and full[0] < 0.5
        and full[1] != body[1]
    )
    accepted = corpus_pipeline.drop_toxic(spark, documents, small_dir)
    assert get_long_text_row(accepted, "text") == (LONG,)


def test_near_duplicate_detection_uses_full_text(spark, small_dir):
    extended_text = f"{BODY} {corpus.generate_text(3, 3 * N_WORDS)}"
    documents = corpus.documents(spark, [(1, BODY), (2, LONG), (3, extended_text)])
    deduplicated = corpus_pipeline.keep_one_of_each_group(spark, documents, small_dir)
    assert corpus.collect_sorted_rows(deduplicated.select("doc_id")) == [(1,), (3,)]


def test_secret_near_end_of_text_is_detected_and_redacted(spark, documents, small_dir):
    start = len(BODY) + 1
    assert get_long_text_row(find_secrets(documents), "spans") == (
        [("assign", start, start + 15)],
    )
    redacted = corpus_pipeline.redact(spark, documents, small_dir)
    assert get_long_text_row(redacted, "text") == (f"{BODY} [REDACTED] {ENDING}",)


def test_redaction_time_is_similar_for_one_long_text_and_many_short_texts(spark):
    def time_redaction(n_texts: int) -> float:
        line_expr = "concat(id, repeat(' some wörds', 360), ' token=madeup123 ')"
        text_expr = f"repeat({line_expr}, {4_000 // n_texts}) AS text"
        texts = spark.range(n_texts, numPartitions=1).selectExpr(
            "id AS doc_id", text_expr
        )
        start = time.perf_counter()
        redacted = redact_secrets(texts).selectExpr(
            "sum(regexp_count(text, 'REDACTED'))"
        )
        assert redacted.first()[0] == 4_000
        return time.perf_counter() - start

    assert 3 * time_redaction(4_000) > time_redaction(1)


def test_mixing_and_sharding_use_full_text(spark, documents, small_dir):
    mixed = corpus_pipeline.mix(spark, documents, small_dir)
    assert get_long_text_row(mixed.distinct(), "text") == (LONG,)
    shards = assign_shards(documents, 2).select("row.doc_id", "size")
    assert get_long_text_row(shards, "size") == (len(LONG) + 16,)


def test_encoding_matches_the_tokenizer(spark, documents, small_dir):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    expected = (
        Tokenizer.from_file(tokenizer_path).encode(LONG, add_special_tokens=False).ids
    )
    encoded = corpus_pipeline.encode(spark, documents, small_dir)
    assert get_long_text_row(encoded, "ids") == (expected,)


def test_language_model_counts_and_scores_every_word(documents):
    scores = TrigramModel.fit(documents).score(documents)
    assert get_long_text_row(scores, "n_tokens", "n_known") == (
        N_WORDS + 32,
        N_WORDS + 32,
    )


def test_end_of_text_is_deduplicated_fingerprinted_and_indexed(spark, documents):
    assert get_long_text_row(remove_repeated_passages(documents), "n_removed") == (30,)
    similarity = (
        fingerprints.with_next_document(documents)
        .filter("doc_id = 1")
        .first()
        .near_next
    )
    query_df = corpus.table(spark, [(0, ENDING)], "item_id long, text string")
    results = LexicalIndex(documents).search(query_df).select("rank", "doc_id")
    assert similarity == 1 and corpus.collect_sorted_rows(results) == [(1, 1), (2, 2)]
