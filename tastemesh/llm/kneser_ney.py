"""A pair of interpolated Kneser-Ney bigram models, one per class, with a shared backoff.

Independently fitted models differ by chance on every rare word, and that noise overwhelms the few
n-grams that discriminate between the classes. Here each class's discounted count is weighted by the
confidence that the n-gram is *informative*. The remaining mass and the discounts back off from
bigrams to the class's unigrams, and from there to a distribution shared by both classes.
"""

import math
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemesh.functions.arrays import search_sorted
from tastemesh.llm.staging import materialize_to_parquet
from tastemesh.llm.words import (
    Words,
    split_batches,
    hashes,
    counts_to_offsets,
    run_sums,
    scrambled,
)

DISCOUNT = 0.75
STEM_LENGTH = 4

# An informative n-gram is at least RATIO times as frequent in one class. Its confidence is 0.5 when
# its G statistic equals EVIDENCE times the log of the number of examples.
MIN_INFORMATIVE_RATIO = 4.0
MIN_INFORMATIVE_EVIDENCE = 2.5

# To dampen word burstiness, n occurrences within a text count as n raised to this power.
REPEAT_EXPONENT = 0.4

_MIN_CONFIDENCE = 1e-3
_CLASSES = (0, 1)
_BOUNDARY_TOKEN = " "
_PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…–—"
_COUNT_BATCH_BYTES = 1 << 20


class Tokens(NamedTuple):
    """Texts tokenized into lowercase stems and suffixes, each text ending in a boundary token.

    Splitting words lets an unseen inflection share the statistics of its stem.
    """

    hashes: np.ndarray
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        words = Words.of(texts)
        normalized = pc.utf8_lower(pc.utf8_trim(words.vocabulary, _PUNCTUATION))
        stems = pc.utf8_slice_codeunits(normalized, 0, STEM_LENGTH)
        suffixes = pc.utf8_replace_slice(normalized, 0, STEM_LENGTH, _BOUNDARY_TOKEN)
        subwords = pa.concat_arrays(
            [pa.array([_BOUNDARY_TOKEN]), stems, suffixes]
        ).dictionary_encode()
        # A word without a suffix gets the boundary token's code, 0, as its suffix code.
        subword_codes = (
            subwords.indices.to_numpy()[1:]
            .reshape(2, len(normalized))
            .T.take(words.codes, axis=0)
        )
        counts = words.counts + run_sums(subword_codes[:, 1] > 0, words.counts)
        codes = np.insert(subword_codes[subword_codes > 0], np.cumsum(counts), 0)
        return cls(hashes(subwords.dictionary).view(np.int64), codes, counts + 1)


class ClassModels(NamedTuple):
    """Both class models in backoff form. Log arrays use natural logs and have one row per class.

    Attributes:
        vocabulary: sorted token hashes. Index ``len(vocabulary)`` represents out-of-vocabulary tokens.
        token_logs: the unigram log-probability of each token.
        backoff_logs: the log backoff weight applied to ``token_logs`` for each context token.
        pairs: sorted informative bigrams, encoded as ``context * (len(vocabulary) + 1) + token``.
        pair_logs: the conditional log-probability of each bigram in ``pairs``.
    """

    vocabulary: np.ndarray
    token_logs: np.ndarray
    backoff_logs: np.ndarray
    pairs: np.ndarray
    pair_logs: np.ndarray

    @classmethod
    def fit(cls, examples: DataFrame, sizes: list[int]) -> "ClassModels":
        """Fit both models on (label, text) rows, where ``sizes[label]`` is the row count of label 0 or 1.

        Every token and informative bigram is stored, so model size is bounded only by the training data.
        """
        bigrams = materialize_to_parquet(
            _count_bigrams(examples).withColumn("trust", _trust(sizes)), "class-pairs"
        )
        unigrams = bigrams.groupBy("token").agg(
            *(
                F.count_if(F.col(f"count_{k}") > 0).alias(f"count_{k}")
                for k in _CLASSES
            ),
            *(F.sum(f"token_texts_{k}").alias(f"texts_{k}") for k in _CLASSES),
        )
        contexts = bigrams.groupBy(F.col("context").alias("token")).agg(
            *(F.sum(f"count_{k}").alias(f"following_{k}") for k in _CLASSES)
        )
        unigrams = unigrams.join(contexts, "token").withColumn("trust", _trust(sizes))
        return cls._smoothed(
            unigrams.toArrow().sort_by("token"), bigrams.filter("trust > 0").toArrow()
        )

    @classmethod
    def _smoothed(cls, unigrams: pa.Table, bigrams: pa.Table) -> "ClassModels":
        vocabulary = unigrams["token"].to_numpy()
        counts = _to_class_matrix(unigrams, "count", padding=1)
        class_mass = np.maximum(counts - DISCOUNT, 0) * np.append(
            unigrams["trust"].to_numpy(), 0
        )
        totals = counts.sum(axis=1)[:, None]
        shared_mass = (counts - class_mass).sum(axis=0)
        shared_mass[-1] = 1
        unigram_probs = (
            class_mass
            + (totals - class_mass.sum(axis=1)[:, None])
            * shared_mass
            / shared_mass.sum()
        ) / totals

        context, token = (
            _places(vocabulary, bigrams[c].to_numpy()) for c in ("context", "token")
        )
        keys = context * len(shared_mass) + token
        sort_order = np.argsort(keys)
        context, token = context[sort_order], token[sort_order]
        context_totals = np.maximum(_to_class_matrix(unigrams, "following"), 1)[
            :, context
        ]
        class_mass = (
            np.maximum(_to_class_matrix(bigrams, "count")[:, sort_order] - DISCOUNT, 0)
            / context_totals
        )
        class_mass *= bigrams["trust"].to_numpy()[sort_order]
        backoff = 1 - np.stack(
            [np.bincount(context, row, len(shared_mass)) for row in class_mass]
        )
        bigram_probs = class_mass + backoff[:, context] * unigram_probs[:, token]
        return cls(
            vocabulary,
            np.log(unigram_probs),
            np.log(backoff),
            keys[sort_order],
            np.log(bigram_probs),
        )

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return the mean token log-probability of each text, with one row per class."""
        tokens = Tokens.of(texts)
        token_ids = _places(self.vocabulary, tokens.hashes)[tokens.codes]
        log_probs = self.log_probabilities(np.roll(token_ids, 1), token_ids)
        return (
            np.stack([run_sums(row, tokens.counts) for row in log_probs])
            / tokens.counts
        )

    def log_probabilities(self, context: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Return log P(token | context) per class. Both arguments are vocabulary indices."""
        log_probs = self.backoff_logs.take(context, axis=1) + self.token_logs.take(
            token, axis=1
        )
        bigram_idx, is_informative = search_sorted(
            self.pairs, context * (len(self.vocabulary) + 1) + token
        )
        log_probs[:, is_informative] = self.pair_logs[:, bigram_idx[is_informative]]
        return log_probs


def _count_bigrams(examples: DataFrame) -> DataFrame:
    """Compute each bigram's continuation count and bigram and token document counts, per class.

    A bigram counts once per distinct preceding token, so duplicated passages have little effect.
    """
    schema = "label int, before long, context long, token long, texts boolean, token_texts boolean"
    trigrams = examples.mapInArrow(_triples, schema).groupBy(
        "label", "before", "context", "token"
    )
    trigrams = trigrams.agg(
        *(F.count_if(name).alias(name) for name in ("texts", "token_texts"))
    )
    terms = {"count": "1L", "texts": "texts", "token_texts": "token_texts"}
    sums = [
        F.expr(f"sum(if(label = {k}, {term}, 0))").alias(f"{name}_{k}")
        for name, term in terms.items()
        for k in _CLASSES
    ]
    return trigrams.groupBy("context", "token").agg(*sums)


def _triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _COUNT_BATCH_BYTES):
        tokens = Tokens.of(batch["text"])
        text_idx = np.repeat(np.arange(len(batch)), tokens.counts)
        token = tokens.hashes[tokens.codes]
        context = np.roll(token, 1)
        prev_context = np.roll(token, 2)
        prev_context[counts_to_offsets(tokens.counts)[:-1]] = tokens.hashes[0]
        yield pa.record_batch(
            {
                "label": batch["label"].take(text_idx),
                "before": prev_context,
                "context": context,
                "token": token,
                "texts": _is_group_start(text_idx, context, token),
                "token_texts": _is_group_start(text_idx, token),
            }
        )


def _is_group_start(*keys: np.ndarray) -> np.ndarray:
    is_first = np.zeros(len(keys[0]), bool)
    is_first[np.unique(scrambled(*keys), return_index=True)[1]] = True
    return is_first


def _trust(sizes: list[int]) -> Column:
    """Return the confidence, from 0 to 1, that an n-gram is informative, based on its G statistic.

    The n-gram must occur in several texts and contexts, so neither repetition within one text nor
    duplicates of a text make it informative. Continuation counts saturate for frequent words, which
    makes them look rarer in the larger class, so the document frequencies must differ as well.
    """
    support = [F.least(f"count_{k}", f"texts_{k}") for k in _CLASSES]
    observed = [
        support[k] ** (1 - REPEAT_EXPONENT) * F.pow(f"count_{k}", REPEAT_EXPONENT)
        for k in _CLASSES
    ]
    rates = [observed[k] / sizes[k] for k in _CLASSES]
    doc_freqs = [F.col(f"texts_{k}") / sizes[k] for k in _CLASSES]
    pooled_rate = (observed[0] + observed[1]) / sum(sizes)
    g_statistic = 2 * sum(
        F.when(observed[k] > 0, observed[k] * F.log(rates[k] / pooled_rate)).otherwise(
            0
        )
        for k in _CLASSES
    )
    favors_non_toxic, favors_toxic = (
        (rates[k] >= MIN_INFORMATIVE_RATIO * rates[1 - k])
        & (doc_freqs[k] >= math.sqrt(MIN_INFORMATIVE_RATIO) * doc_freqs[1 - k])
        for k in _CLASSES
    )
    confidence = 1 / (
        1 + F.exp((MIN_INFORMATIVE_EVIDENCE * math.log(sum(sizes)) - g_statistic) / 2)
    )
    is_informative = (
        (support[0] + support[1] > 1)
        & (favors_non_toxic | favors_toxic)
        & (confidence >= _MIN_CONFIDENCE)
    )
    return F.when(is_informative, confidence).otherwise(0.0)


def _to_class_matrix(table: pa.Table, prefix: str, padding: int = 0) -> np.ndarray:
    matrix = np.stack([table[f"{prefix}_{k}"].to_numpy() for k in _CLASSES]).astype(
        float
    )
    return np.pad(matrix, ((0, 0), (0, padding)))


def _places(vocabulary: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    indices, in_vocabulary = search_sorted(vocabulary, tokens)
    return np.where(in_vocabulary, indices, len(vocabulary))
