"""Compressed integer sequences and trie levels that support vectorized, in-place lookups.

Each is encoded as one array of 64-bit words, which may be part of a memory-mapped file. The trie
follows Pibiri and Venturini, "Efficient Data Structures for Massive N-Gram Datasets" (2017).
"""

import numpy as np

from tastemesh.llm.words import counts_to_offsets, run_starts

# A bit vector stores the position of every nth one and every nth zero to speed up select queries.
SELECT_SAMPLE_INTERVAL = 2_048


class PackedInts:
    """Bit-packed integers, using the minimum width for their range, which must be below 2**56."""

    def __init__(self, buffer: np.ndarray):
        self.width = int(buffer[0])
        self._lowest = int(buffer[1])
        # View overlapping 64-bit words at every byte offset, so a single read covers any value.
        self._words = np.ndarray(
            (8 * len(buffer) - 23,), "<i8", buffer, offset=16, strides=(1,)
        )

    @staticmethod
    def encode(values: np.ndarray, width: int | None = None) -> np.ndarray:
        """Bit-pack ``values``. If ``width`` is given, keep only that many low bits of each."""
        base = int(values.min()) if width is None and len(values) else 0
        residuals = (values - base).astype("<i8")
        width = int(residuals.max(initial=0)).bit_length() if width is None else width
        bits = np.unpackbits(
            residuals.view(np.uint8).reshape(-1, 8), 1, width, bitorder="little"
        )
        return np.concatenate([[width, base], _pack_bits(bits.ravel()), [0]])

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        bit_offsets = places * self.width
        residuals = self._words[bit_offsets >> 3] >> (bit_offsets & 7)
        return (residuals & ((1 << self.width) - 1)) + self._lowest


class BitVector:
    """A bit vector with a sampled select index, so finding the nth one or zero takes a short scan."""

    def __init__(self, buffer: np.ndarray):
        self._words, samples = _split_length_prefixed(buffer)
        self._samples = [
            PackedInts(encoded) for encoded in _split_length_prefixed(samples)
        ]

    @staticmethod
    def encode(bits: np.ndarray) -> np.ndarray:
        positions = (
            np.flatnonzero(bits == bit)[::SELECT_SAMPLE_INTERVAL] for bit in (0, 1)
        )
        samples = (
            PackedInts.encode(np.append(sampled, len(bits))) for sampled in positions
        )
        return _concat_length_prefixed(
            _pack_bits(bits), _concat_length_prefixed(*samples)
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``bit`` with the given 0-based ranks.

        A single scan covers all ranks, so they should be close together.
        """
        if not ranks.size:
            return ranks
        first = ranks.min() // SELECT_SAMPLE_INTERVAL
        last = ranks.max() // SELECT_SAMPLE_INTERVAL
        begin, end = self._samples[bit][np.array([first, last + 1])]
        scan_bytes = self._words.view(np.uint8)[begin >> 3 : (end + 7) >> 3]
        bits = np.unpackbits(
            scan_bytes if bit else ~scan_bytes, bitorder="little"
        ).view(bool)
        return (
            begin
            + np.flatnonzero(bits[begin & 7 :])[ranks - first * SELECT_SAMPLE_INTERVAL]
        )


class EliasFano:
    """A sorted sequence of n integers from 0 to u, stored in about ``2 + log2(u / n)`` bits each.

    Low bits are bit-packed. High bits identify a bucket, which is unary-coded in a bit vector as a
    zero followed by a one per value. Both parts are read in place, so loading is zero-copy.
    """

    def __init__(self, buffer: np.ndarray):
        low, high = _split_length_prefixed(buffer[2:])
        self._low = PackedInts(low)
        self._high = BitVector(high)
        self._length, self._spare_bucket = map(int, buffer[:2])

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        max_value = int(values.max(initial=0))
        width = max(0, (max_value // max(len(values), 1)).bit_length() - 1)
        sentinel_bucket = (max_value >> width) + 1
        bits = np.zeros(len(values) + sentinel_bucket + 2, np.uint8)
        bits[(values >> width) + np.arange(1, len(values) + 1)] = 1
        payload = _concat_length_prefixed(
            PackedInts.encode(values, width), BitVector.encode(bits)
        )
        return np.concatenate([[len(values), sentinel_bucket], payload])

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        bucket = self._high.select(1, places) - places - 1
        return (bucket << self._low.width) | self._low[places]

    def values(self) -> np.ndarray:
        return self[np.arange(self._length)]

    def successor(
        self, values: np.ndarray, *bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first element >= each value, and whether it is an exact match.

        ``bounds`` optionally restricts each search to the index range [start, stop).
        """
        bucket = np.minimum(values >> self._low.width, self._spare_bucket)
        low = values & ((1 << self._low.width) - 1)
        bucket_edges = np.stack([bucket, bucket + 1])
        start, stop = self._high.select(0, bucket_edges) - bucket_edges
        if bounds:
            start = start.clip(*bounds)
            stop = stop.clip(*bounds)
        is_match = np.zeros(len(values), bool)
        active = np.flatnonzero(start < stop)
        begin = start[active]
        end = stop[active]
        targets = low[active]
        while len(active):
            mid = (begin + end) >> 1
            mid_values = self._low[mid]
            is_match[active[mid_values == targets]] = True
            start[active] = begin = np.where(mid_values < targets, mid + 1, begin)
            end = np.where(mid_values < targets, end, mid)
            remaining = np.flatnonzero(begin < end)
            active = active[remaining]
            begin = begin[remaining]
            end = end[remaining]
            targets = targets[remaining]
        return start, is_match


class TrieLevel:
    """One trie level: the children of all nodes in the previous level, each labelled with a word id.

    Monotone pointers give each parent's range of children. Labels are stored relative to their
    context, as the word id offset by the last label before the range. This makes the whole level
    one ascending sequence, so a child lookup is a single successor search.
    """

    def __init__(self, buffer: np.ndarray):
        self._pointers, self._labels = map(EliasFano, _split_length_prefixed(buffer))

    @staticmethod
    def encode(parents: np.ndarray, word_ids: np.ndarray, n_parents: int) -> np.ndarray:
        """Encode a level from distinct children sorted by parent and word id."""
        pointers = counts_to_offsets(np.bincount(parents, minlength=n_parents))
        deltas = np.diff(word_ids, prepend=0)
        first_children = run_starts(parents)
        deltas[first_children] = word_ids[first_children] + 1
        return _concat_length_prefixed(
            EliasFano.encode(pointers), EliasFano.encode(counts_to_offsets(deltas))
        )

    def children(self) -> tuple[np.ndarray, np.ndarray]:
        """Decode the level into its original parents and word ids."""
        pointers = self._pointers.values()
        labels = self._labels.values()
        parents = np.arange(len(pointers) - 1).repeat(np.diff(pointers))
        return parents, labels[1:] - labels[pointers[parents]] - 1

    def find(self, parents: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Return the child index for each (parent, word id), or -1 if the parent or child is missing.

        Consecutive duplicates are looked up once, so sorted input is fastest.
        """
        children = np.full(len(parents), -1)
        valid = np.flatnonzero(parents >= 0)
        (parents, word_ids), run_lengths = _runs(parents[valid], word_ids[valid])
        (contexts,), query_counts = _runs(parents)
        first, last = self._pointers[np.stack([contexts, contexts + 1])]
        base, first, last = (
            np.repeat(x, query_counts) for x in (self._labels[first], first, last)
        )
        # Siblings are distinct and sorted, so at most n of them precede word id n.
        last = np.minimum(last, first + 1 + word_ids)
        indices, is_match = self._labels.successor(
            base + word_ids + 1, first + 1, last + 1
        )
        children[valid] = np.repeat(np.where(is_match, indices - 1, -1), run_lengths)
        return children


def _runs(*keys: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    starts = run_starts(*keys)
    return [key[starts] for key in keys], np.diff(starts, append=len(keys[0]))


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    packed = np.packbits(bits, bitorder="little")
    return np.pad(packed, (0, -len(packed) % 8)).view("<i8")


def _concat_length_prefixed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.concatenate([[len(first)], first, second])


def _split_length_prefixed(buffer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return buffer[1 : 1 + buffer[0]], buffer[1 + buffer[0] :]
