"""Exact substring deduplication across a corpus, using super-k-mer partitioning.

A window is ``k`` consecutive words, and its minimiser is the lowest hash of any short n-gram within
it. Identical windows have the same minimiser, and adjacent windows usually do too. A run of windows
with the same minimiser (a super-k-mer) is therefore shuffled to that minimiser's bucket as a single
string, so the shuffle is about three times the text size instead of ``k`` times (Li et al., 2013;
Deorowicz et al., 2015).
"""

import math
from collections.abc import Callable
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tastemesh.functions.arrays import search_sorted, concat_ranges
from tastemesh.llm import packets
from tastemesh.llm.packets import Batches
from tastemesh.llm.staging import lent_settings, materialize_to_parquet
from tastemesh.llm.words import (
    BLOCK_BYTES,
    Words,
    split_batches,
    hashes,
    to_list_array,
    run_starts,
    run_sums,
    scrambled,
)

WINDOW_WORDS = 20
MINIMISER_WORDS = 3

# Target bytes of input text per bucket.
BUCKET_BYTES = 3 << 20

# Skew is measured per hash slot. A slot with over half the average bucket load is considered hot.
_SLOTS_PER_BUCKET = 16
_MAX_ID = 2**63 - 1

_PACKET_SCHEMA = pa.schema({"bucket": "int32", "places": "binary", "texts": "binary"})
_LOCATION_SCHEMA = pa.schema(dict.fromkeys(["rank", "digest", "start", "end"], "int64"))
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, spans array<struct<start: long, end: long>>, "
    "kept_text string"
)


def remove_repeated_passages(
    documents: DataFrame, window: int = WINDOW_WORDS, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove duplicate passages and return (doc_id, n_words, n_removed, spans, kept_text) per row.

    A word is removed if it lies in a window that also starts earlier, either in a document with a
    lower id or in the same document. Windows are taken from the original input and compared word by
    word, so hash collisions cannot cause false matches. ``spans`` holds the removed (start, end)
    word offsets, end exclusive, and ``kept_text`` is the remaining words joined by single spaces.

    Null texts have no words, and nothing is removed from texts shorter than a window. Null ids sort
    last. Rows with the same id and different texts are ordered by text hash; rows with the same id
    and text count as one document and each get its result. A very long text is split into runs by
    one task, in linear time and memory.
    """
    if window < 1:
        raise ValueError(f"a window needs at least one word: {window}")
    texts = documents.select(F.col("doc_id").cast("long"), "text").withColumns(
        {"rank": F.coalesce("doc_id", F.lit(_MAX_ID)), "digest": F.xxhash64("text")}
    )
    duplicate_spans = (
        build_super_kmers(texts, window, bucket_bytes)
        .mapInArrow(
            partial(_find_duplicate_spans, window, bucket_bytes),
            from_arrow_schema(_LOCATION_SCHEMA),
        )
        .groupBy("rank", "digest")
        .agg(F.collect_set(F.struct("start", "end")).alias("repeats"))
    )
    texts_with_spans = texts.join(
        materialize_to_parquet(duplicate_spans, "repeated-passages"),
        ["rank", "digest"],
        "left",
    )
    return texts_with_spans.select("doc_id", "text", "repeats").mapInArrow(
        _remove_spans, _RESULT_SCHEMA
    )


def build_super_kmers(texts: DataFrame, window: int, bucket_bytes: int) -> DataFrame:
    """Convert (rank, digest, text) rows to (bucket, places, texts) packets, grouped by bucket."""
    with lent_settings(texts.sparkSession):
        router = _Router.measured(texts.select("text"), window, bucket_bytes)
    # Sort so that a retried task splits its rows into the same blocks.
    sorted_texts = texts.select("rank", "digest", "text").sortWithinPartitions(
        "rank", "digest"
    )
    routed = packets.route_packets(
        sorted_texts, router.n_buckets, router.send, _rebucket_packets, _PACKET_SCHEMA
    )
    return packets.repartition_by_bucket(routed, router.n_buckets)


class _Runs(NamedTuple):
    """A batch of super-k-mers with their texts, locations and buckets.

    ``places`` holds the locations: one column per run, with rows rank, digest, start and end.
    """

    texts: pa.Array
    places: np.ndarray
    buckets: np.ndarray

    @classmethod
    def joined(cls, parts: list["_Runs"]) -> "_Runs":
        texts, locations, buckets = zip(*parts, strict=True)
        return cls(pa.concat_arrays(texts), np.hstack(locations), np.hstack(buckets))

    @classmethod
    def unpacked(cls, locations: bytes, texts: bytes) -> "_Runs":
        lines = packets.decompress(texts).split(b"\n")
        fields = packets.unpack(locations)
        return cls(
            pa.array(lines, pa.binary()).view(pa.string()), fields[:-1], fields[-1]
        )

    def packed(self) -> tuple[bytes, bytes]:
        (lines,) = pc.binary_join(to_list_array(self.texts, [len(self.texts)]), "\n")
        return packets.pack(*self.places, self.buckets), packets.compress(
            lines.as_buffer()
        )

    def take(self, indices: np.ndarray) -> "_Runs":
        return _Runs(
            self.texts.take(indices), self.places[:, indices], self.buckets[indices]
        )

    def dealt(self, buckets_per_packet: int) -> pa.RecordBatch:
        """Build one packet per bucket range, sending only the locations of local duplicates."""
        originals, duplicates = self.originals_and_copies()
        bucket_groups = packets.group_by_bucket(
            self.buckets[originals], buckets_per_packet
        )
        rows = [
            (bucket, *self.take(originals[indices]).packed())
            for bucket, indices in bucket_groups
        ]
        if duplicates.size:
            arbitrary_bucket = rows[duplicates[0, 0] % len(rows)][0]
            rows.append(
                (arbitrary_bucket, packets.pack(*_merge_spans(duplicates)), None)
            )
        return packets.to_record_batch(rows, _PACKET_SCHEMA)

    def originals_and_copies(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each distinct run's first occurrence and the duplicate locations."""
        text_codes = self.texts.dictionary_encode().indices.to_numpy()
        first_indices, duplicate_indices = _split_first_and_duplicates(
            text_codes, self.places
        )
        return first_indices, self.places[:, duplicate_indices]

    def repeated_windows(self, window: int) -> np.ndarray:
        """Return the locations of windows that duplicate an earlier window in these runs.

        Sorting by hash filters out the many unique windows. The rest are sorted by their words for
        an exact comparison.
        """
        words = Words.of(self.texts)
        n_windows = words.counts - window + 1
        starts = concat_ranges(words.starts(), n_windows)
        window_hashes = _rolling_reduce(scrambled(words.codes), window, scrambled)[
            starts
        ]
        order = np.argsort(window_hashes)
        hash_counts = np.diff(run_starts(window_hashes[order]), append=len(order))
        candidates = np.sort(order[np.repeat(hash_counts > 1, hash_counts)])

        run_indices = np.repeat(np.arange(len(n_windows)), n_windows)[candidates]
        locations = self.places[:, run_indices]
        locations[2] += starts[candidates] - words.starts()[run_indices]
        locations[3] = locations[2] + window
        window_keys = np.ascontiguousarray(
            sliding_window_view(words.codes, window)[starts[candidates]]
        )
        window_keys = window_keys.view(f"S{window * window_keys.itemsize}").ravel()
        _, duplicate_indices = _split_first_and_duplicates(
            np.unique(window_keys, return_inverse=True)[1], locations
        )
        return locations[:, duplicate_indices]


class _Router(NamedTuple):
    """Skew-aware partitioner that assigns each window to a bucket based only on its words.

    Windows are partitioned by minimiser, or by their own hash if the minimiser's slot is hot. This
    spreads the load even for a phrase that appears in a third of all documents.
    """

    window: int
    n_buckets: int
    hot_slots: np.ndarray

    @classmethod
    def measured(cls, texts: DataFrame, window: int, bucket_bytes: int) -> "_Router":
        """Choose the bucket count and detect hot slots (fewer than twice the bucket count)."""
        (n_bytes,) = texts.agg(F.sum(F.octet_length("text"))).first()
        base_router = cls(
            window,
            max(1, math.ceil((n_bytes or 0) / bucket_bytes)),
            np.zeros(0, np.int64),
        )
        loads = texts.mapInArrow(base_router.loads, "slot long, load long")
        loads = materialize_to_parquet(
            loads.groupBy("slot").agg(F.sum("load").alias("load")), "minimiser-loads"
        )
        (n_windows,) = loads.agg(F.sum("load")).first()
        hot_slots = loads.where(
            F.col("load") > (n_windows or 0) / base_router.n_buckets / 2
        ).toArrow()
        return base_router._replace(hot_slots=np.sort(hot_slots["slot"].to_numpy()))

    def send(self, buckets_per_packet: int, batches: Batches) -> Batches:
        """Split each block into runs and serialize them as packets."""
        return (
            self._runs(block).dealt(buckets_per_packet)
            for block in split_batches(batches)
        )

    def loads(self, batches: Batches) -> Batches:
        """Count the windows per slot in each block."""
        for block in split_batches(batches):
            words = Words.of(block["text"])
            starts, minimisers = self._minimisers(
                words, hashes(words.vocabulary)[words.codes]
            )
            run_offsets = run_starts(minimisers)
            slots, slot_indices = np.unique(
                self._slots(minimisers[run_offsets]), return_inverse=True
            )
            loads = np.bincount(
                slot_indices, np.diff(run_offsets, append=len(starts)), len(slots)
            )
            yield pa.record_batch({"slot": slots, "load": loads.astype(np.int64)})

    def _minimisers(
        self, words: Words, word_hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and minimiser of every window."""
        starts = concat_ranges(
            words.starts(), np.maximum(words.counts - self.window + 1, 0)
        )
        width = min(MINIMISER_WORDS, self.window)
        ngram_hashes = _rolling_reduce(word_hashes, width, scrambled)
        return (
            starts,
            _rolling_reduce(ngram_hashes, self.window - width + 1, np.minimum)[starts],
        )

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (scrambled(keys) % np.uint64(self.n_buckets * _SLOTS_PER_BUCKET)).astype(
            np.int64
        )

    def _runs(self, block: pa.RecordBatch) -> _Runs:
        words = Words.of(block["text"])
        word_hashes = hashes(words.vocabulary)[words.codes]
        starts, keys = self._minimisers(words, word_hashes)
        if len(self.hot_slots):
            _, is_hot = search_sorted(self.hot_slots, self._slots(keys))
            keys[is_hot] = _rolling_reduce(word_hashes, self.window, scrambled)[
                starts[is_hot]
            ]
        doc_indices = np.repeat(np.arange(len(block), dtype=np.int32), words.counts)[
            starts
        ]
        run_offsets = run_starts(doc_indices, keys)
        doc_indices, begins = doc_indices[run_offsets], starts[run_offsets]
        ends = begins + np.diff(run_offsets, append=len(starts)) + self.window - 1
        texts = pa.array(list(words.passages(begins, ends)), pa.binary()).view(
            pa.string()
        )
        doc_keys = (block[name].to_numpy()[doc_indices] for name in ("rank", "digest"))
        locations = np.stack(
            [
                *doc_keys,
                begins - words.starts()[doc_indices],
                ends - words.starts()[doc_indices],
            ]
        )
        return _Runs(texts, locations, self._slots(keys[run_offsets]) % self.n_buckets)


def _rebucket_packets(buckets_per_packet: int, batches: Batches) -> Batches:
    """Buffer packets into blocks and rebucket them. Locations of known duplicates pass through."""
    buffer, buffered_bytes = [], 0
    for bucket, locations, texts in packets.iter_batch_rows(batches):
        if texts is None:
            yield packets.to_record_batch([(bucket, locations, None)], _PACKET_SCHEMA)
            continue
        buffer.append(_Runs.unpacked(locations, texts))
        buffered_bytes += buffer[-1].texts.nbytes
        if buffered_bytes > 3 * BLOCK_BYTES:
            yield _Runs.joined(buffer).dealt(buckets_per_packet)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _Runs.joined(buffer).dealt(buckets_per_packet)


def _rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Compute a rolling minimum or hash over ``width`` values by combining overlapping halves."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _split_first_and_duplicates(
    group_ids: np.ndarray, locations: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted column indices of each group's first occurrence and of all later locations."""
    is_first = np.bincount(group_ids)[group_ids] == 1
    order = np.flatnonzero(~is_first)
    order = order[np.lexsort((*locations[2::-1, order], group_ids[order]))]
    group_starts = run_starts(group_ids[order])
    is_first[order[group_starts]] = True
    earliest = np.repeat(order[group_starts], np.diff(group_starts, append=len(order)))
    is_duplicate = (locations[:3, order] != locations[:3, earliest]).any(axis=0)
    return np.flatnonzero(is_first), np.sort(order[is_duplicate])


def _merge_spans(locations: np.ndarray) -> np.ndarray:
    """Merge each span with the previous one if it starts within or directly after that span."""
    rank, digest, start, end = locations
    extends_previous = (rank[1:] == rank[:-1]) & (digest[1:] == digest[:-1])
    extends_previous &= (start[:-1] <= start[1:]) & (start[1:] <= end[:-1])
    group_starts = np.flatnonzero(np.append(True, ~extends_previous)[: len(rank)])
    return np.vstack(
        [locations[:3, group_starts], np.maximum.reduceat(end, group_starts)]
    )


def _find_duplicate_spans(window: int, bucket_bytes: int, batches: Batches) -> Batches:
    def to_span_batch(locations: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(list(_merge_spans(locations)), schema=_LOCATION_SCHEMA)

    def deduplicate_runs(buffer: list[_Runs]) -> tuple[_Runs, np.ndarray]:
        runs = _Runs.joined(buffer)
        originals, duplicates = runs.originals_and_copies()
        return runs.take(originals), duplicates

    for _, rows in groupby(packets.iter_batch_rows(batches), lambda row: row[0]):
        buffer, buffered_bytes = [], 0
        for _, locations, texts in rows:
            if texts is None:
                yield to_span_batch(packets.unpack(locations))
                continue
            buffer.append(_Runs.unpacked(locations, texts))
            buffered_bytes += buffer[-1].texts.nbytes
            # A common passage arrives from every block, so deduplicate early to limit memory use.
            if buffered_bytes > 4 * bucket_bytes:
                runs, duplicates = deduplicate_runs(buffer)
                buffer, buffered_bytes = [runs], 0
                yield to_span_batch(duplicates)
        if buffer:
            (runs, duplicates), buffer = deduplicate_runs(buffer), None
            yield to_span_batch(np.hstack([duplicates, runs.repeated_windows(window)]))


def _remove_spans(batches: Batches) -> Batches:
    for block in split_batches(batches):
        words, duplicate_spans = Words.of(block["text"]), block["repeats"]
        doc_offsets = np.repeat(
            words.starts(), duplicate_spans.value_lengths().fill_null(0).to_numpy()
        )
        start_counts, end_counts = (
            np.bincount(
                doc_offsets + boundary.to_numpy(), minlength=len(words.codes) + 1
            )
            for boundary in duplicate_spans.flatten().flatten()
        )
        is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0
        n_removed = run_sums(is_removed, words.counts)
        remaining_words = to_list_array(
            words.vocabulary.take(words.codes[~is_removed]), words.counts - n_removed
        )

        doc_indices = np.repeat(np.arange(len(block)), words.counts)
        run_offsets = run_starts(doc_indices, is_removed)
        lengths = np.diff(run_offsets, append=len(doc_indices))[is_removed[run_offsets]]
        run_offsets = run_offsets[is_removed[run_offsets]]
        starts = run_offsets - words.starts()[doc_indices[run_offsets]]
        spans = pa.StructArray.from_arrays([starts, starts + lengths], ["start", "end"])
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_words": words.counts,
                "n_removed": n_removed,
                "spans": to_list_array(
                    spans, np.bincount(doc_indices[run_offsets], minlength=len(block))
                ),
                "kept_text": pc.binary_join(remaining_words, " "),
            }
        )
