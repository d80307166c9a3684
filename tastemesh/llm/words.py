"""Words, the runs of characters between ASCII white space, in columns and in Arrow blocks."""

import string
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Text that a task works on at once. Its arrays take some twenty times as much memory.
BLOCK_BYTES = 4 << 20

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def text_or_empty() -> Column:
    """The ``text`` column, with the empty text for null."""
    return F.coalesce("text", F.lit("")).alias("text")


def words(text: Column) -> Column:
    """The words of a text."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed and fetched once however often it is mentioned."""
    return F.transform(F.array(value), use)[0]


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about ``limit`` bytes in their ``text`` column."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        starts = run_starts((np.cumsum(sizes) - sizes) // limit)
        for start, length in zip(
            starts, np.diff(starts, append=len(batch)), strict=True
        ):
            yield batch.slice(start, length)
    # A worker lives on between tasks, and would hold what Arrow has freed.
    pa.default_memory_pool().release_unused()


def split_text_column(texts: pa.Array) -> Iterator[pa.Array]:
    """``blocks`` of a bare column."""
    return (
        block["text"] for block in split_batches([pa.record_batch({"text": texts})])
    )


def utf8_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """The bytes of several texts, one after another, and how many each has; none if it is null."""
    values = texts.cast(pa.binary()).fill_null(b"")
    return b"".join(values.to_pylist()), pc.binary_length(values).to_numpy().astype(
        np.int64
    )


class Words(NamedTuple):
    """The words of several texts, one text after another.

    Attributes:
        vocabulary: the distinct words, so that work on a word is done once for all its uses.
        codes: each word's place in the vocabulary.
        counts: the number of words in each text; none in a null text.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        trimmed = pc.ascii_trim(texts.cast(pa.string()), string.whitespace)
        lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = lists.flatten().dictionary_encode()
        counts = lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts)

    def starts(self) -> np.ndarray:
        """Where in ``codes`` each text begins."""
        return np.cumsum(self.counts) - self.counts

    def passages(self, starts: np.ndarray, stops: np.ndarray) -> Iterator[bytes]:
        """The words of each non-empty stretch of ``codes``, joined by single spaces, in UTF-8."""
        spaced = pc.binary_join_element_wise(self.vocabulary, "", " ").take(self.codes)
        begins = counts_to_offsets(pc.binary_length(spaced).to_numpy())
        text = spaced.buffers()[2].to_pybytes() if len(spaced) else b""
        bounds = zip(begins[starts].data, (begins[stops] - 1).data, strict=True)
        return (text[begin:end] for begin, end in bounds)


def hashes(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def scrambled(*keys: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of parallel integer arrays."""
    mixed = np.ones(len(keys[0]), np.uint64)
    for key in keys:
        mixed += key.astype(np.uint64, copy=False)
        mixed *= _ODD_MULTIPLIER
        mixed ^= mixed >> np.uint64(29)
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs begins, and then where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """The rows at which any of the parallel arrays changes, the first row included."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(changed)


def run_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The sums of consecutive runs of the given lengths; 0 for an empty run."""
    sums = np.zeros(len(counts), np.result_type(values, np.int64))
    sums[counts > 0] = np.add.reduceat(
        values, counts_to_offsets(counts)[:-1][counts > 0], dtype=sums.dtype
    )
    return sums


def to_list_array(values: pa.Array | np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Consecutive runs of the given lengths as a column of lists."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )
