"""Build and search one segment of an inverted index over a block of texts.

A query's short posting lists are scored term-at-a-time. The partial scores then act as one more
posting list, bounded by their maximum, in a document-at-a-time traversal that skips through the
long lists (Fontoura et al., 2011). The traversal uses MaxScore (Turtle and Flood, 1995): lists
whose combined upper bounds are below the score threshold are non-essential, and are only probed
for candidates from the essential lists.
"""

import heapq
import math
import string
from bisect import bisect_left
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastemesh.functions.arrays import concat_ranges
from tastemesh.llm.words import (
    Words,
    to_list_array,
    counts_to_offsets,
    run_starts,
    utf8_bytes,
)

SEGMENT_SCHEMA = (
    "n_documents long, n_terms long, doc_ids array<long>, lengths array<long>, "
    "terms array<string>, dfs array<int>, places binary, tfs binary"
)

# A posting list is long if it contains more than this fraction of a segment's documents.
LONG_LIST_SHARE = 1 / 4

_IMPACT_SCALE = 10**9
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALISATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


def build_index_segment(documents: pa.RecordBatch) -> list:
    """Index a batch of (doc_id, text) and return the columns of a single ``SEGMENT_SCHEMA`` row.

    ``places`` (segment-local document indices) and ``tfs`` (term frequencies) hold the concatenated
    posting lists, in the narrowest integer type that fits.
    """
    (data, sizes), n_rows = utf8_bytes(documents["text"]), len(documents)
    buffers = counts_to_offsets(sizes).astype(np.int32), data.translate(
        _NORMALISATION_TABLE
    )
    terms = Words.of(pa.StringArray.from_buffers(n_rows, *map(pa.py_buffer, buffers)))
    occurrences = np.sort(
        terms.codes * np.int64(n_rows) + np.repeat(np.arange(n_rows), terms.counts)
    )
    starts = run_starts(occurrences)
    term_ids, places = np.divmod(occurrences[starts], n_rows)
    doc_freqs = np.bincount(term_ids, minlength=len(terms.vocabulary)).astype(np.int32)
    list_columns = documents["doc_id"], terms.counts, terms.vocabulary, doc_freqs
    return [
        [np.count_nonzero(terms.counts)],
        [len(occurrences)],
        *(to_list_array(values, [len(values)]) for values in list_columns),
        *(
            [_encode_narrow_ints(values)]
            for values in (places, np.diff(starts, append=len(occurrences)))
        ),
    ]


class TopKCollector:
    """Collects a query's top ``k`` documents. Ties go to the lower id, with null ids last.

    If given the ``score`` and ``doc_id`` of the k-th best document found elsewhere, it only keeps
    documents that rank above that one.
    """

    def __init__(self, k: int, score: int = 0, doc_id: int | None = None):
        self.k = k
        self._heap = []
        self._to_beat = _hit_sort_key(score, doc_id)

    @property
    def is_full(self) -> bool:
        """Whether ``k`` documents have been found, by this collector or elsewhere."""
        return self._to_beat[0] > 0

    @property
    def floor(self) -> int:
        """The minimum score a document needs to enter the top ``k``."""
        return max(self._to_beat[0], 1)

    def offer(self, score: int, doc_id: int | None) -> None:
        if (sort_key := _hit_sort_key(score, doc_id)) > self._to_beat:
            push = heapq.heappushpop if len(self._heap) == self.k else heapq.heappush
            push(self._heap, sort_key)
            if len(self._heap) == self.k:
                self._to_beat = self._heap[0]

    def entries(self) -> list[tuple[int | None, int]]:
        """Return the collected (doc_id, score) pairs in arbitrary order."""
        return [
            (None if key == -math.inf else -key, score) for score, key in self._heap
        ]


class PostingCursor:
    """A cursor over a sorted posting list. No posting adds more than ``bound`` to a score."""

    __slots__ = ("_at", "_impacts", "_places", "_weight", "bound", "place")

    def __init__(
        self, places: np.ndarray, impacts: np.ndarray, weight: int, max_impact: int
    ):
        self._places = places.data
        self._impacts = impacts.data
        self._weight = int(weight)
        self._at, self.place, self.bound = (
            0,
            self._places[0],
            int(weight) * int(max_impact),
        )

    def take(self, place: int) -> int:
        """Advance past the document at ``place`` and return this list's contribution to its score."""
        if self.place > place:
            return 0
        pos = bisect_left(self._places, place, self._at)
        contribution = 0
        if pos < len(self._places) and self._places[pos] == place:
            pos, contribution = pos + 1, self._weight * self._impacts[pos]
        self._at, self.place = pos, (
            self._places[pos] if pos < len(self._places) else math.inf
        )
        return contribution


class SegmentReader:
    """Reads one segment's posting lists for the given terms and computes each posting's impact.

    Args:
        segment: a ``SEGMENT_SCHEMA`` row.
        terms: the distinct terms to load. ``search`` refers to them by index.
        length_norms: each document's length normalisation, which is added to 1000 times the term
            frequency in the denominator of the impact.

    Attributes:
        n_visited: the number of candidate documents evaluated by all searches so far.
    """

    def __init__(
        self, segment: pa.StructScalar, terms: pa.Array, length_norms: np.ndarray
    ):
        self._doc_ids = segment["doc_ids"].as_py()
        self.n_visited = 0
        offsets = counts_to_offsets(segment["dfs"].values.to_numpy())
        term_ids = pc.index_in(segment["terms"].values, terms).fill_null(-1).to_numpy()
        matched = np.flatnonzero(term_ids >= 0)
        starts, self._lengths = np.zeros((2, len(terms)), np.int64)
        starts[term_ids[matched]], self._lengths[term_ids[matched]] = (
            offsets[matched],
            np.diff(offsets)[matched],
        )

        posting_indices = concat_ranges(starts, self._lengths)
        self._places, tfs = (
            _decode_narrow_ints(segment[name], offsets[-1], posting_indices)
            for name in ("places", "tfs")
        )
        self._impacts = _IMPACT_SCALE * tfs // (1000 * tfs + length_norms[self._places])
        self._starts = counts_to_offsets(self._lengths)
        self._highest = np.zeros(len(terms), np.int64)
        np.maximum.at(
            self._highest, np.arange(len(terms)).repeat(self._lengths), self._impacts
        )

    def search(
        self, term_ids: np.ndarray, weights: np.ndarray, collector: TopKCollector
    ) -> None:
        """Offer ``collector`` every document in this segment that qualifies for its top k."""
        is_long = self._lengths[term_ids] > LONG_LIST_SHARE * len(self._doc_ids)
        partial_scores = self._sums(term_ids[~is_long], weights[~is_long])
        threshold = collector.floor
        if not collector.is_full and len(partial_scores) >= collector.k:
            # Seed the threshold by fully scoring the k documents with the highest partial scores.
            cursors = self._cursors(term_ids[is_long], weights[is_long])
            seed_docs = sorted(
                np.argpartition(partial_scores, -collector.k)[-collector.k :].tolist()
            )
            scores = (
                int(partial_scores[place]) + sum(c.take(place) for c in cursors)
                for place in seed_docs
            )
            threshold = max(threshold, min(scores))

        cursors = self._cursors(term_ids[is_long], weights[is_long])
        candidates = np.flatnonzero(
            partial_scores >= max(threshold - sum(c.bound for c in cursors), 1)
        )
        if len(candidates):
            cursors.append(
                PostingCursor(
                    candidates, partial_scores[candidates], 1, partial_scores.max()
                )
            )
        self._walk(cursors, threshold, collector)

    def _sums(self, term_ids: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return each document's partial score for the given terms."""
        posting_indices = concat_ranges(self._starts[term_ids], self._lengths[term_ids])
        contributions = self._impacts[posting_indices] * weights.repeat(
            self._lengths[term_ids]
        )
        partial_scores = np.zeros(len(self._doc_ids), np.int64)
        np.add.at(partial_scores, self._places[posting_indices], contributions)
        return partial_scores

    def _cursors(
        self, term_ids: np.ndarray, weights: np.ndarray
    ) -> list[PostingCursor]:
        term_slices = map(slice, self._starts[term_ids], self._starts[term_ids + 1])
        return [
            PostingCursor(
                self._places[term_slice], self._impacts[term_slice], weight, max_impact
            )
            for term_slice, weight, max_impact in zip(
                term_slices, weights, self._highest[term_ids], strict=True
            )
        ]

    def _walk(
        self, cursors: list[PostingCursor], threshold: int, collector: TopKCollector
    ) -> None:
        cursors.sort(key=lambda cursor: cursor.bound)
        cumulative_bounds = list(accumulate(cursor.bound for cursor in cursors))
        n_nonessential = bisect_left(cumulative_bounds, threshold)
        while (
            place := min((c.place for c in cursors[n_nonessential:]), default=math.inf)
        ) < math.inf:
            self.n_visited += 1
            score = sum(cursor.take(place) for cursor in cursors[n_nonessential:])
            for i in reversed(range(n_nonessential)):
                if score + cumulative_bounds[i] < threshold:
                    break
                score += cursors[i].take(place)
            if score >= threshold:
                collector.offer(score, self._doc_ids[place])
                threshold = max(threshold, collector.floor)
                n_nonessential = bisect_left(cumulative_bounds, threshold)


def _hit_sort_key(score: int, doc_id: int | None) -> tuple[int, float]:
    return score, -math.inf if doc_id is None else -doc_id


def _encode_narrow_ints(values: np.ndarray) -> bytes:
    return values.astype(np.min_scalar_type(values.max(initial=0))).tobytes()


def _decode_narrow_ints(
    encoded: pa.BinaryScalar, n_values: int, indices: np.ndarray
) -> np.ndarray:
    data = encoded.as_buffer()
    return np.frombuffer(data, f"u{data.size // n_values}")[indices].astype(np.int64)
