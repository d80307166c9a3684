"""Fixed-length, document-level feature vectors for text classifiers."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tastemesh.functions.arrays import to_vectors
from tastemesh.llm.words import (
    Words,
    hashes,
    run_starts,
    run_sums,
    scrambled,
    split_text_column,
    utf8_bytes,
)

# Byte classes. The last one holds the UTF-8 lead bytes of non-ASCII characters.
BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b"\n",
    b".",
    b",;:",
    b"!?",
    b"\"'()-",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    bytes(range(0xC0, 0x100)),
)
# Word shapes: very short, very long, no letters, all caps, capitalised, and alphabetic words
# followed by clause- or sentence-ending punctuation.
WORD_SHAPE_PATTERNS = (
    r"^\pL{1,3}$",
    r"^.{16}",
    r"^\PL+$",
    r"^\p{Lu}{2}\P{Ll}*$",
    r"^\p{Lu}\p{Ll}",
    r"^\pL+[.,;:!?]$",
)
NGRAM_SIZES = (1, 2, 3, 5)
WORD_BUCKETS = 32

N_FEATURES = (
    3
    + len(BYTE_CLASSES)
    + len(WORD_SHAPE_PATTERNS)
    + 2 * len(NGRAM_SIZES)
    + WORD_BUCKETS
)


def text_features(text: Column) -> Column:
    """Return ``N_FEATURES`` length, character, repetition and word features, roughly in [0, 1].

    Ratios are square-root transformed to stabilise their variance. Null text is treated as
    empty. Time and memory are linear in the text length, even for very long texts.
    """

    @F.arrow_udf("array<float>")
    def features_udf(texts: pa.Array) -> pa.Array:
        return to_vectors(
            np.vstack([extract_features(batch) for batch in split_text_column(texts)])
        )

    return features_udf(F.make_valid_utf8(F.coalesce(text, F.lit(""))))


def extract_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text in the batch."""
    words, (data, n_bytes) = Words.of(texts), utf8_bytes(texts)
    text_idx = np.repeat(np.arange(len(texts)), words.counts)
    shape_masks = (
        pc.match_substring_regex(words.vocabulary, pattern)
        for pattern in WORD_SHAPE_PATTERNS
    )
    buckets = (hashes(pc.utf8_lower(words.vocabulary)) % WORD_BUCKETS).astype(np.intp)
    flat_idx = text_idx * WORD_BUCKETS + buckets[words.codes]
    word_counts = np.column_stack(
        [
            *(
                run_sums(np.asarray(mask)[words.codes], words.counts)
                for mask in shape_masks
            ),
            *(
                count
                for n in NGRAM_SIZES
                for count in _count_ngram_repeats(words, text_idx, n)
            ),
            np.bincount(flat_idx, minlength=len(texts) * WORD_BUCKETS).reshape(
                -1, WORD_BUCKETS
            ),
        ]
    )
    byte_counts = np.column_stack(
        [run_sums(_byte_class_mask(data, c), n_bytes) for c in BYTE_CLASSES]
    )
    n_words, n_bytes = np.maximum(words.counts, 1), np.maximum(n_bytes, 1)
    length_features = np.log(n_words) / 10, n_words**-0.5, np.sqrt(n_words / n_bytes)
    ratio_features = np.sqrt(byte_counts / n_bytes[:, None]), np.sqrt(
        word_counts / n_words[:, None]
    )
    return np.column_stack([*length_features, *ratio_features]).astype(np.float32)


def _byte_class_mask(data: bytes, byte_class: bytes) -> np.ndarray:
    return np.frombuffer(
        data.translate(bytes(byte in byte_class for byte in range(256))), np.uint8
    )


def _count_ngram_repeats(
    words: Words, text_idx: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's total word n-gram repeats and the repeats of its most frequent n-gram."""
    starts = np.flatnonzero(
        text_idx[n - 1 :] == text_idx[: max(len(text_idx) - n + 1, 0)]
    )
    ngram_hashes = scrambled(*(words.codes[starts + offset] for offset in range(n)))
    # Pack the text index into the high bits so that a single sort groups by text and n-gram.
    hash_bits = np.uint64(64 - len(words.counts).bit_length())
    keys = np.sort(
        text_idx[starts].astype(np.uint64) << hash_bits
        | ngram_hashes >> (64 - hash_bits)
    )
    group_starts = run_starts(keys)
    group_text_idx = (keys[group_starts] >> hash_bits).astype(np.intp)
    repeats = np.diff(group_starts, append=len(keys)) - 1
    max_repeats = np.zeros(len(words.counts), np.int64)
    np.maximum.at(max_repeats, group_text_idx, repeats)
    return np.bincount(group_text_idx, repeats, len(max_repeats)), max_repeats
