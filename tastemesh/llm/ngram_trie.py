"""One shard of a smoothed trigram model, stored as an Elias-Fano trie in a memory-mapped file.

For consecutive tokens ``u``, ``v`` and ``w``, with c denoting counts, the model interpolates

    P(w)       = (c(w) + 1) / (N + V + 1)
    P(w | v)   = (c(v w) + s(v) P(w)) / (c(v) + s(v))
    P(w | u v) = (c(u v w) + s(u v) P(w | v)) / (c(u v) + s(u v))

The prior strengths s grow with the unigram counts according to Heaps' law. The last line equals
``(P(w | v) + c(u v w) / s(u v)) * b(u v)`` with the backoff weight ``b = s / (c + s)``. A bigram's
backoff weight is applied at its last token, one token before it is needed. Scoring a token then
only requires the shard of its last two words, along the trie path v, w, u. A hot bigram (one too
frequent for a single shard) is salted by u across all shards, and every task has its count.

Each bigram and trigram node stores its smoothed probability, times the bigram's backoff weight, as
a quantised logarithm. A token takes the value of the deepest node on its path. If its bigram is
also unseen, it backs off from v to the unigram model.

A shard is first written as an intermediate file of raw counts. A rare word is counted in its home
shard, the only one where it is a context, and every shard containing the word needs that count
before it can be finalised. A shard may not contain the w of an unseen bigram, but in that case
c(w) + 1 is just a factor of the probability. That factor is therefore always applied where the
word is the context, which happens exactly once for each token of a text.
"""

import os
import uuid
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs

from tastemesh.functions.arrays import search_sorted
from tastemesh.llm.elias_fano import PackedInts, TrieLevel
from tastemesh.llm.words import hashes, run_starts, scrambled

# Common words get ids from 1 by descending count. A rare word's id is its hash with RARE_WORD_FLAG
# set. The boundary token ends each text and is the context of its first word.
BOUNDARY_TOKEN = 0
RARE_WORD_FLAG = 1 << 62

# Quantisation steps per unit of log10 probability.
QUANTISATION_SCALE = 256

BIGRAM_STRENGTH = 10.0
TRIGRAM_STRENGTH = 40.0
HEAPS_EXPONENT = 0.75

# Tokens per trie lookup batch, small enough to fit in the CPU cache.
_TOKEN_BATCH_SIZE = 1 << 14
_LEVELS = ("contexts", "pairs", "triples")


class Unigrams(NamedTuple):
    """The common-word vocabulary and training token totals, shared with every task.

    Attributes:
        hashes: the hashes of the common words, in ascending order.
        numbers: the word id for each hash.
        counts: the count for each word id.
        hot_pairs: the sorted ``pair_key`` values of the hot bigrams, which are salted across shards.
        hot_counts: the count of each hot bigram.
    """

    hashes: np.ndarray
    numbers: np.ndarray
    counts: np.ndarray
    n_tokens: int
    n_distinct: int
    hot_pairs: np.ndarray = np.zeros(0, np.int64)
    hot_counts: np.ndarray = np.zeros(0, np.int64)

    @property
    def n_common(self) -> int:
        return len(self.counts)

    def number(self, vocabulary: pa.Array) -> np.ndarray:
        word_hashes = hashes(vocabulary).view(np.int64)
        word_ids = word_hashes & (RARE_WORD_FLAG - 1) | RARE_WORD_FLAG
        order = np.argsort(word_hashes)
        indices, is_common = search_sorted(self.hashes, word_hashes[order])
        word_ids[order[is_common]] = self.numbers[indices[is_common]]
        return word_ids

    def pair_key(self, v: np.ndarray, w: np.ndarray) -> np.ndarray:
        """Return an integer key that uniquely identifies each bigram of common words."""
        return np.minimum(v, self.n_common) * (self.n_common + 1) + np.minimum(
            w, self.n_common
        )

    def hot_count(self, v: np.ndarray, w: np.ndarray) -> np.ndarray:
        """Return c(v w) for hot bigrams and 0 for all others."""
        indices, is_hot = search_sorted(self.hot_pairs, self.pair_key(v, w))
        return np.append(self.hot_counts, 0)[np.where(is_hot, indices, -1)]

    def bigram(
        self, v_count: np.ndarray, w_count: np.ndarray, pair_count: np.ndarray
    ) -> np.ndarray:
        """Compute P(w | v) from c(v), c(w) and c(v w)."""
        strength = BIGRAM_STRENGTH * (1 + v_count) ** HEAPS_EXPONENT
        unigram_prob = (w_count + 1) / (self.n_tokens + self.n_distinct + 1)
        return (pair_count + strength * unigram_prob) / (v_count + strength)

    def pair_strength(self, u_count: np.ndarray, v_count: np.ndarray) -> np.ndarray:
        """Compute s(u v) from the bigram's expected count if the words were independent."""
        expected_count = u_count / max(self.n_tokens, 1) * v_count
        return TRIGRAM_STRENGTH * (1 + expected_count) ** HEAPS_EXPONENT

    def charge(self, v_count, w_count, pair_count, has_next) -> np.ndarray:
        """Compute the adjustment factor that turns a token's probability into its score term.

        b(v w) is 1 for an unseen bigram, and for the last token of a text (``has_next`` is false).
        """
        strength = self.pair_strength(v_count, w_count)
        return (
            strength
            / (pair_count * has_next + strength)
            * (v_count + 1)
            / (w_count + 1)
        )

    def shard_of(
        self, v: np.ndarray, w: np.ndarray, u: np.ndarray, n_shards: int
    ) -> np.ndarray:
        """Hash-partition by (v, w), salting hot bigrams with u.

        A rare v is partitioned by v alone, so that it can be counted within one shard.
        """
        keys = (
            v,
            np.where(v < RARE_WORD_FLAG, w, 0),
            np.where(self.hot_count(v, w) > 0, u, 0),
        )
        return (scrambled(*keys) % np.uint64(n_shards)).astype(np.int64)


class ShardCounts:
    """A shard's trie of raw counts, converted to probabilities once rare-word counts are known."""

    def __init__(self, uri: str):
        self._parts = _memory_map_arrays(uri)
        self.rare_words = self._parts["rare"]

    @staticmethod
    def write(uri: str, grams: np.ndarray, unigrams: Unigrams) -> None:
        """Build and write the trie levels from a matrix whose rows are v, w, u and count."""
        _write_arrays_atomically(uri, _encode(grams, unigrams))

    def home_counts(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the counts of the given rare training words, whose home must be this shard."""
        return PackedInts(self._parts["home_counts"])[
            np.searchsorted(self.rare_words, word_ids)
        ]

    def finish(self, uri: str, rare_counts: np.ndarray, unigrams: Unigrams) -> None:
        """Write the final ``TrieShard``, given the corpus-wide count of each of ``rare_words``."""
        (_, contexts), (context_idx, w), (pair_idx, u) = (
            TrieLevel(self._parts[name]).children() for name in _LEVELS
        )
        v = contexts[context_idx]
        word_counts = np.concatenate([unigrams.counts, rare_counts])
        pair_counts = PackedInts(self._parts["pair_counts"])[np.arange(len(w))]
        pair_counts = np.maximum(pair_counts, unigrams.hot_count(v, w))
        pair_stats = word_counts[v], word_counts[w], pair_counts
        bigram_probs = unigrams.bigram(*pair_stats)
        adjustments = unigrams.charge(*pair_stats, w != BOUNDARY_TOKEN)
        triple_counts = PackedInts(self._parts["triple_counts"])[np.arange(len(u))]
        trigram_terms = bigram_probs[pair_idx] + triple_counts / unigrams.pair_strength(
            word_counts[u], pair_stats[0][pair_idx]
        )
        value_arrays = {
            "rare_counts": np.append(rare_counts, 0),
            "pair_terms": _quantise_log_probs(bigram_probs * adjustments),
            "triple_terms": _quantise_log_probs(trigram_terms * adjustments[pair_idx]),
        }
        trie_arrays = {name: self._parts[name] for name in ("rare", *_LEVELS)}
        _write_arrays_atomically(
            uri,
            trie_arrays
            | {
                name: PackedInts.encode(values) for name, values in value_arrays.items()
            },
        )


class TrieShard:
    """A shard's three trie levels and their quantised score terms, read in place from its file."""

    def __init__(self, uri: str, unigrams: Unigrams):
        parts = _memory_map_arrays(uri)
        self._unigrams = unigrams
        self._rare = parts["rare"]
        self._contexts, self._pairs, self._triples = (
            TrieLevel(parts[name]) for name in _LEVELS
        )
        self._rare_counts, self._pair_terms, self._triple_terms = (
            PackedInts(parts[name])
            for name in ("rare_counts", "pair_terms", "triple_terms")
        )

    def look_up(
        self, v: np.ndarray, w: np.ndarray, u: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's quantised score term, and the count of ``v`` if it is rare."""
        unigrams = self._unigrams
        v, w, u = (
            _remap_word_ids(word_ids, self._rare, unigrams) for word_ids in (v, w, u)
        )
        order = _fast_argsort(v * (unigrams.n_common + len(self._rare) + 1) + w)
        terms, rare_counts = np.empty((2, len(v)), np.int64)
        for batch in np.split(
            order, range(_TOKEN_BATCH_SIZE, len(v), _TOKEN_BATCH_SIZE)
        ):
            terms[batch], rare_counts[batch] = self._descend(
                v[batch], w[batch], u[batch]
            )
        return terms, rare_counts

    def _descend(
        self, v: np.ndarray, w: np.ndarray, u: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        unigrams = self._unigrams
        context_idx = self._contexts.find(np.zeros_like(v), v)
        pair_idx = self._pairs.find(context_idx, w)
        triple_idx = self._triples.find(pair_idx, u)

        is_rare = v >= unigrams.n_common
        rare_counts = np.zeros_like(v)
        rare_counts[is_rare] = self._rare_counts[v[is_rare] - unigrams.n_common]
        no_pair = pair_idx < 0
        has_triple = triple_idx >= 0
        terms = np.empty_like(v)
        v_counts = np.where(is_rare, rare_counts, unigrams.counts.take(v, mode="clip"))[
            no_pair
        ]
        # A hot bigram is salted across shards, so it may have no node in this one.
        pair_counts = unigrams.hot_count(v[no_pair], w[no_pair])
        pair_stats = (
            v_counts,
            unigrams.counts.take(w[no_pair], mode="clip") * (pair_counts > 0),
            pair_counts,
        )
        adjustments = unigrams.charge(*pair_stats, w[no_pair] != BOUNDARY_TOKEN)
        terms[no_pair] = _quantise_log_probs(unigrams.bigram(*pair_stats) * adjustments)
        terms[~no_pair] = self._pair_terms[pair_idx[~no_pair]]
        terms[has_triple] = self._triple_terms[triple_idx[has_triple]]
        return terms, rare_counts


def _encode(grams: np.ndarray, unigrams: Unigrams) -> dict[str, np.ndarray]:
    rare = np.sort(grams[:3][grams[:3] >= RARE_WORD_FLAG])
    rare = rare[run_starts(rare)]
    v, w, u = (_remap_word_ids(word_ids, rare, unigrams) for word_ids in grams[:3])
    vocab_size = unigrams.n_common + len(rare)

    pairs, pair_idx = _unique_with_inverse(v * vocab_size + w)
    pair_v, pair_w = np.divmod(pairs, vocab_size)
    pair_counts = np.bincount(pair_idx, grams[3], len(pairs))
    contexts, context_idx = _unique_with_inverse(pair_v)
    home_counts = np.bincount(pair_v, pair_counts, vocab_size)[unigrams.n_common :]

    has_triple = v != BOUNDARY_TOKEN
    triples, triple_idx = _unique_with_inverse(
        pair_idx[has_triple] * vocab_size + u[has_triple]
    )
    parents, triple_u = np.divmod(triples, vocab_size)
    triple_counts = np.bincount(triple_idx, grams[3][has_triple], len(triples))
    return {
        "rare": rare,
        "contexts": TrieLevel.encode(np.zeros_like(contexts), contexts, 1),
        "pairs": TrieLevel.encode(context_idx, pair_w, len(contexts)),
        "triples": TrieLevel.encode(parents, triple_u, len(pairs)),
        "home_counts": PackedInts.encode(home_counts.astype(np.int64)),
        "pair_counts": PackedInts.encode(pair_counts.astype(np.int64)),
        "triple_counts": PackedInts.encode(triple_counts.astype(np.int64)),
    }


def _quantise_log_probs(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(QUANTISATION_SCALE * np.log10(probabilities)).astype(np.int64)


def _fast_argsort(keys: np.ndarray) -> np.ndarray:
    """Argsort non-negative keys. Sorting them with their indices in the low bits is much faster."""
    index_bits = len(keys).bit_length()
    if keys.max(initial=0) >> (63 - index_bits):
        return np.argsort(keys)
    return np.sort(keys << index_bits | np.arange(len(keys))) & ((1 << index_bits) - 1)


def _unique_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the index of each input key among them."""
    order = _fast_argsort(keys)
    inverse = np.empty_like(keys)
    keys = keys[order]
    starts = run_starts(keys)
    inverse[order] = np.arange(len(starts)).repeat(np.diff(starts, append=len(keys)))
    return keys[starts], inverse


def _remap_word_ids(
    word_ids: np.ndarray, rare: np.ndarray, unigrams: Unigrams
) -> np.ndarray:
    """Map to dense ids: common words first, then the shard's rare words, then unknown words."""
    word_ids = word_ids.copy()
    is_rare = word_ids >= RARE_WORD_FLAG
    indices, is_known = search_sorted(rare, word_ids[is_rare])
    word_ids[is_rare] = unigrams.n_common + np.where(is_known, indices, len(rare))
    return word_ids


def _resolved(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    if uri.startswith("file:") or "://" not in uri:
        return fs.LocalFileSystem(), os.path.abspath(uri.removeprefix("file:"))
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _write_arrays_atomically(uri: str, parts: dict[str, np.ndarray]) -> None:
    """Write arrays to an Arrow IPC file atomically, by way of a temporary file."""
    columns = {
        name: pa.LargeListArray.from_arrays([0, len(arr)], arr)
        for name, arr in parts.items()
    }
    batch = pa.record_batch(columns)
    filesystem, path = _resolved(uri)
    filesystem.create_dir(os.path.dirname(path))
    temp_path = f"{path}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_file(
        sink, batch.schema
    ) as writer:
        writer.write_batch(batch)
    filesystem.move(temp_path, path)


def _memory_map_arrays(uri: str) -> dict[str, np.ndarray]:
    """Memory-map a file's arrays. Remote shards cannot be mapped, but are small enough to read."""
    filesystem, path = _resolved(uri)
    if isinstance(filesystem, fs.LocalFileSystem):
        buffer = pa.py_buffer(np.memmap(path, mode="r"))
    else:
        with filesystem.open_input_file(path) as remote_file:
            buffer = remote_file.read_buffer()
    batch = pa.ipc.open_file(buffer).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}
