"""Tests for the trigram model and its Elias-Fano structures against simple in-memory references."""

import math
import tracemalloc
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import fs

from tastemesh.llm import language_model, ngram_trie, queries
from tastemesh.llm.elias_fano import EliasFano, PackedInts, TrieLevel
from tastemesh.llm.language_model import TrigramModel
from tests.llm import corpus

END_TOKEN = None
INT_LISTS = st.lists(st.integers(0, 300) | st.integers(0, 2**45), max_size=300)


def tokenize(text: str | None) -> list:
    return [*corpus.split(corpus.lower(text)), END_TOKEN]


class ReferenceModel:
    """Dictionary-based reference implementation of the trigram model."""

    def __init__(self, texts):
        self.words = Counter()
        self.pairs = Counter()
        self.triples = Counter()
        for text in texts:
            padded = [END_TOKEN, *tokenize(text)]
            self.words.update(padded[1:])
            self.pairs.update(zip(padded, padded[1:]))
            self.triples.update(zip(padded, padded[1:], padded[2:]))
        self.n = self.words.total()
        self.total = self.n + len(self.words) + 1

    def probability(self, u, v, w) -> float:
        prior_strength = (
            ngram_trie.BIGRAM_STRENGTH
            * (1 + self.words[v]) ** ngram_trie.HEAPS_EXPONENT
        )
        unigram_prob = (self.words[w] + 1) / self.total
        bigram_prob = (self.pairs[v, w] + prior_strength * unigram_prob) / (
            self.words[v] + prior_strength
        )
        if v is END_TOKEN:
            return bigram_prob
        expected_count = self.words[u] * self.words[v] / self.n
        prior_strength = (
            ngram_trie.TRIGRAM_STRENGTH
            * (1 + expected_count) ** ngram_trie.HEAPS_EXPONENT
        )
        return (self.triples[u, v, w] + prior_strength * bigram_prob) / (
            self.pairs[u, v] + prior_strength
        )

    def check(self, text, n_tokens, n_known, unigram_score, score) -> None:
        tokens = tokenize(text)
        assert (n_tokens, n_known) == (
            len(tokens),
            sum(self.words[w] > 0 for w in tokens),
        )
        expected_unigram_score = sum(
            math.log10((self.words[w] + 1) / self.total) for w in tokens
        )
        assert unigram_score == pytest.approx(expected_unigram_score, rel=1e-9)
        padded = [END_TOKEN, END_TOKEN, *tokens]
        expected_score = sum(
            math.log10(self.probability(*trigram))
            for trigram in zip(padded, padded[1:], padded[2:])
        )
        assert score == pytest.approx(
            expected_score, abs=len(tokens) / ngram_trie.QUANTISATION_SCALE
        )


def build_trie_shard(uri: str, grams: np.ndarray, unigrams) -> ngram_trie.TrieShard:
    ngram_trie.ShardCounts.write(f"{uri}-draft", grams, unigrams)
    ngram_trie.ShardCounts(f"{uri}-draft").finish(uri, np.zeros(0, np.int64), unigrams)
    return ngram_trie.TrieShard(uri, unigrams)


@settings(deadline=None)
@given(INT_LISTS, INT_LISTS)
def test_encoded_sequences_support_indexing_and_successor_search(values, targets):
    indices = np.arange(len(values))
    signed = np.array(values, np.int64) - 100
    assert PackedInts(PackedInts.encode(signed))[indices].tolist() == signed.tolist()
    values, targets = np.array(sorted(values), np.int64), np.array(
        targets + values, np.int64
    )
    sequence = EliasFano(EliasFano.encode(values))
    assert sequence[indices].tolist() == values.tolist()
    successor_indices, is_match = sequence.successor(targets)
    assert successor_indices.tolist() == np.searchsorted(values, targets).tolist()
    assert is_match.tolist() == np.isin(targets, values).tolist()


def test_elias_fano_overhead_is_about_two_bits_per_element():
    values = np.sort(np.random.default_rng(1).integers(0, 2**26, 2**16))
    assert 64 * len(EliasFano.encode(values)) / len(values) < 12.1


def test_long_skewed_sequence_is_decoded_from_sampled_positions():
    rng = np.random.default_rng(2)
    values = np.sort(
        np.append(rng.integers(0, 2**30, 9_000), rng.integers(0, 99, 9_000))
    )
    sequence = EliasFano(EliasFano.encode(values))
    for indices in np.array_split(np.arange(len(values)), 37):
        assert np.array_equal(sequence[indices], values[indices])
        targets = values[indices] + 1
        assert np.array_equal(
            sequence.successor(targets)[0], values.searchsorted(targets)
        )


@settings(deadline=None)
@given(st.sets(st.tuples(st.integers(0, 5), st.integers(0, 9))))
def test_trie_level_finds_children_only_under_their_parent(children):
    child_indices = {child: index for index, child in enumerate(sorted(children))}
    level = TrieLevel(
        TrieLevel.encode(*np.array(list(child_indices), np.int64).reshape(-1, 2).T, 6)
    )
    lookup_keys = [(parent, word) for parent in range(-1, 6) for word in range(25)]
    assert level.find(*np.array(lookup_keys).T).tolist() == [
        child_indices.get(child, -1) for child in lookup_keys
    ]
    assert list(zip(*level.children(), strict=True)) == list(child_indices)


@pytest.mark.parametrize("rare, shard_tokens", [(1, 10**6), (6, 9_000)])
def test_scores_match_reference_on_edge_cases(spark, odd, nothing, rare, shard_tokens):
    train_rows = corpus.make_edge_case_texts()[1::2]
    reference = ReferenceModel([text for _, text in train_rows])
    common_words = sum(
        count > rare for word, count in reference.words.items() if word is not END_TOKEN
    )
    model = TrigramModel.fit(
        corpus.documents(spark, train_rows), common_words, shard_tokens
    )
    texts = {
        (doc_id, len(tokenize(text))): text
        for doc_id, text in corpus.make_edge_case_texts()
    }
    rows = model.score(odd).collect()
    assert (
        len(rows) == len(corpus.make_edge_case_texts())
        and model.train_tokens == reference.n
    )
    for row in rows:
        reference.check(texts[row[:2]], *row[1:])
    assert model.score(nothing).isEmpty()


def test_scores_do_not_depend_on_broadcast_vocabulary_size(spark):
    train_texts = (
        [corpus.generate_text(seed, 60, 200) for seed in range(30)]
        + ["often"] * 36
        + ["once"]
    )
    eval_texts = [
        *train_texts,
        corpus.generate_text(99, 60, 300),
        "new often",
        "new once",
        "new never",
    ]
    train_df, eval_df = (
        corpus.documents(spark, list(enumerate(t))) for t in (train_texts, eval_texts)
    )
    small_broadcast_rows, full_broadcast_rows = (
        sorted(TrigramModel.fit(train_df, common_words, 500).score(eval_df).collect())
        for common_words in (1, 10**6)
    )
    assert small_broadcast_rows == full_broadcast_rows
    assert (
        small_broadcast_rows[-3].score
        > small_broadcast_rows[-2].score
        > small_broadcast_rows[-1].score
    )
    reference = ReferenceModel(train_texts)
    for text, row in zip(eval_texts, small_broadcast_rows, strict=True):
        reference.check(text, *row[1:])


def test_multi_hop_routing_preserves_all_tokens(odd, several_hops, monkeypatch):
    monkeypatch.setattr(language_model, "_COLLECTOR_TEXTS", 6)
    monkeypatch.setattr(language_model, "_BUNDLE_COLUMNS", 500)
    reference = ReferenceModel([text for _, text in corpus.make_edge_case_texts()])
    texts = {
        (doc_id, len(tokenize(text))): text
        for doc_id, text in corpus.make_edge_case_texts()
    }
    rows = TrigramModel.fit(odd, shard_tokens=3_000).score(odd).collect()
    assert len(rows) == len(corpus.make_edge_case_texts())
    for row in rows:
        reference.check(texts[row[:2]], *row[1:])


def test_remote_shard_lookups_match_memory_mapped_shard(tmp_path, monkeypatch):
    counts = np.array([4.0, 9.0, 7.0, 1.0])
    unigrams = ngram_trie.Unigrams(np.arange(2), np.arange(1, 3), counts, 20, 3)
    grams = np.array([[1, 2, 1], [2, 1, 0], [0, 1, 2], [4, 5, 4]])
    results = []
    for filesystem in (
        fs.LocalFileSystem(),
        fs.SubTreeFileSystem("/", fs.LocalFileSystem()),
    ):
        monkeypatch.setattr(
            ngram_trie,
            "_resolved",
            lambda uri, filesystem=filesystem: (filesystem, uri),
        )
        uri = str(tmp_path / filesystem.type_name / "shard.arrow")
        uri = uri if filesystem.type_name == "local" else uri.lstrip("/")
        results.append(
            build_trie_shard(uri, grams, unigrams).look_up(*grams[:3])[0].tolist()
        )
    empty_shard_result = (
        build_trie_shard(f"{uri}-empty", grams[:, :0], unigrams)
        .look_up(*grams[:3])[0]
        .tolist()
    )
    assert results[0] == results[1] != empty_shard_result


def test_shard_stores_quantised_terms_and_is_searched_in_place(tmp_path):
    grams = np.vstack(
        [np.random.default_rng(1).zipf(1.2, (3, 300_000)) % 5_000, [1] * 300_000]
    )
    counts = np.bincount(grams[1], minlength=5_000)
    word_ids = np.arange(1, 5_000)
    unigrams = ngram_trie.Unigrams(word_ids, word_ids, counts, 300_000, 5_000)
    shard_path = tmp_path / "one"
    build_trie_shard(str(shard_path), grams, unigrams)
    column_names = pa.ipc.open_file(shard_path).schema.names
    assert {"pair_terms", "triple_terms"} < set(
        column_names
    ) and "pair_counts" not in column_names
    tracemalloc.start()
    try:
        ngram_trie.TrieShard(str(shard_path), unigrams).look_up(*grams[:3, :1])
        assert tracemalloc.get_traced_memory()[1] < shard_path.stat().st_size / 5
    finally:
        tracemalloc.stop()


def test_frequent_bigrams_do_not_skew_shard_sizes(spark):
    train_rows = [(n, f"a{n} of the b{n} of the yours truly") for n in range(2_000)]
    model = TrigramModel.fit(corpus.documents(spark, train_rows), shard_tokens=2_000)
    shard_sizes = [
        file.stat().st_size
        for file in Path(model.folder.removeprefix("file:")).iterdir()
    ]
    assert len(shard_sizes) == 9 and max(shard_sizes) < 1.3 * min(shard_sizes)
    reference = ReferenceModel([text for _, text in train_rows])
    eval_texts = {n: f"a{n} of the new{n} of the b{n} yours truly" for n in range(30)}
    for row in model.score(corpus.documents(spark, list(eval_texts.items()))).collect():
        reference.check(eval_texts[row.doc_id], *row[1:])


def test_reference_probabilities_sum_to_one():
    reference = ReferenceModel(
        [corpus.generate_text(seed, 30, 200) for seed in range(20)]
    )
    for context in [
        (END_TOKEN, END_TOKEN),
        (END_TOKEN, "w1"),
        ("w1", "w1"),
        ("w2", "new"),
        ("new", "w3"),
    ]:
        assert sum(
            reference.probability(*context, w) for w in [*reference.words, "?"]
        ) == pytest.approx(1)


def test_model_fit_on_empty_corpus_returns_zero_log_probabilities(odd, nothing):
    scores_df = TrigramModel.fit(nothing).score(odd)
    assert set(scores_df.select("n_known", "unigram_score", "score").collect()) == {
        (0, 0.0, 0.0)
    }


def test_query_matches_reference_and_beats_baseline_on_held_out_texts(
    spark, small_dir, small_texts
):
    held_out_ids = {
        doc_id for doc_id, _ in small_texts if zlib.crc32(b"%d" % doc_id) % 7 == 2
    }
    reference = ReferenceModel(
        [text for doc_id, text in small_texts if doc_id not in held_out_ids]
    )
    rows = {
        row.doc_id: row
        for row in queries.language_model_scores(spark, small_dir).collect()
    }
    for doc_id, text in small_texts:
        row = rows[doc_id]
        assert (row.held_out, row.train_tokens) == (doc_id in held_out_ids, reference.n)
        reference.check(text, row.n_tokens, row.n_known, row.base_score, row.score)
    assert (
        sum(rows[doc_id].score - rows[doc_id].base_score for doc_id in held_out_ids) > 0
    )
