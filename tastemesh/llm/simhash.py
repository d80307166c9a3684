"""Near-duplicate detection using SimHash Hamming distance and connected components."""

import math
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemesh.functions.arrays import merge_components, concat_ranges
from tastemesh.llm.staging import materialize_to_parquet
from tastemesh.llm.words import Words, split_text_column
from tastemesh.operators.graph import compute_component_labels
from tastemesh.operators.keyed import broadcast_if_small, lookup_join

SHINGLE_WORDS = 4
HAMMING_RADIUS = 4
HASH_SEED = 42

# Target number of fingerprints per LSH bucket (``lane``), and fingerprints per comparison tile.
LANE_ROWS = 8_192
TILE_ROWS = 256

_FINGERPRINT_BITS = 64
_MAX_MATCHING_BANDS = 4


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a text's signed 64-bit SimHash: the bits set in over half of its shingle hashes.

    Shingles are word n-grams, including duplicates, ASCII-lowercased and hashed with XXH64. A text
    with fewer than ``shingle_words`` words is a single shingle. Null texts and texts without words
    have fingerprint 0.
    """

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_fingerprints(chunk, shingle_words)
                for chunk in split_text_column(texts)
            ]
        )

    return fingerprints(text)


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    rows_per_bucket: int = LANE_ROWS,
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for every row.

    Fingerprints within Hamming distance ``radius`` are connected, with no false negatives, and
    ``component_id`` is the lowest id in the connected component. It is null only if all ids in the
    component are null. Texts without words are matched like any other, and duplicate rows are
    preserved. A very long text is hashed whole by one task, in linear time and memory.
    """
    fingerprints = documents.select(
        "doc_id", simhash(F.col("text"), shingle_words).alias("fingerprint")
    )
    fingerprints = materialize_to_parquet(fingerprints, "simhash")
    component_ids = _compute_component_ids(
        fingerprints, F.col("doc_id"), radius, rows_per_bucket
    )
    groups = lookup_join(fingerprints, component_ids, "fingerprint")
    return groups.select("doc_id", "fingerprint", F.col("leader").alias("component_id"))


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
) -> DataFrame:
    """Keep one row, with all its columns, per component found by ``group_near_duplicates``.

    The row with the lowest id is kept, nulls last. Ties are broken by text hash, and arbitrarily
    among rows with the same id and hash.
    """
    row_key = F.struct(
        F.isnull("doc_id").alias("last"), "doc_id", F.xxhash64("text").alias("digest")
    )
    fingerprint = simhash(F.col("text"), shingle_words).alias("fingerprint")
    fingerprints = materialize_to_parquet(
        documents.select(row_key.alias("name"), fingerprint), "simhash"
    )
    component_ids = _compute_component_ids(
        fingerprints, F.col("name"), radius, LANE_ROWS
    )
    key_counts = lookup_join(
        fingerprints.groupBy("name", "fingerprint").count(),
        component_ids,
        "fingerprint",
    )
    # List only keys to drop or deduplicate; a small list is broadcast to avoid shuffling the text.
    flagged_keys = key_counts.filter("name != leader OR count > 1").selectExpr(
        "name", "name = leader AS stays"
    )
    flagged_keys = materialize_to_parquet(flagged_keys, "near-duplicates")
    rows = documents.select(row_key.alias("name"), F.struct("*").alias("row"))
    deduplicated = rows.join(broadcast_if_small(flagged_keys), "name", "anti")
    duplicate_keys = flagged_keys.filter("stays")
    if n_duplicate_keys := duplicate_keys.count():
        duplicate_rows = rows.join(
            broadcast_if_small(duplicate_keys, n_duplicate_keys), "name", "semi"
        )
        deduplicated = deduplicated.union(duplicate_rows.dropDuplicates(["name"]))
    return deduplicated.select("row.*")


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, rows_per_bucket: int = LANE_ROWS
) -> DataFrame:
    """Return edges (a, b) that transitively connect all distinct fingerprints within the radius.

    To avoid a quadratic all-pairs comparison, fingerprints are hashed into LSH buckets (``lane``),
    once per mask from ``build_band_masks``; any pair within the radius shares at least one bucket.
    Oversized buckets are split into sub-buckets (``slab``), and each pair of sub-buckets forms a
    group that is compared exactly, tile by tile. Each group returns a spanning forest instead of
    all matching pairs.
    """
    n_buckets = max(1, math.ceil(fingerprints.count() / rows_per_bucket))
    masks = (
        np.array(build_band_masks(radius, n_buckets), np.uint64).view(np.int64).tolist()
    )
    bucket_ids = [
        F.pmod(F.xxhash64(F.col("fingerprint").bitwiseAND(mask)), F.lit(n_buckets))
        + table_id * n_buckets
        for table_id, mask in enumerate(masks)
    ]
    bucketed = fingerprints.select(
        "fingerprint", F.explode(F.array(*bucket_ids)).alias("lane")
    )
    split_counts = bucketed.groupBy("lane").agg(
        F.ceil(F.count("*") / (2 * rows_per_bucket)).alias("slabs")
    )
    skewed_buckets = broadcast_if_small(
        split_counts.filter("slabs > 1"), len(masks) * n_buckets // 2
    )
    return (
        bucketed.join(skewed_buckets, "lane", "left")
        .selectExpr("lane", "fingerprint", "coalesce(slabs, 1) AS slabs")
        .withColumn("slab", F.pmod(F.xxhash64("fingerprint"), "slabs"))
        .withColumn("other", F.explode(F.expr("sequence(0, slabs - 1)")))
        .withColumns(
            {"low": F.least("slab", "other"), "high": F.greatest("slab", "other")}
        )
        .select("lane", "low", "high", "slab", "fingerprint")
        .groupBy("lane", "low", "high")
        .applyInArrow(
            lambda group: _link_near_duplicates(group, radius), "a long, b long"
        )
    )


def build_band_masks(radius: int, n_buckets: int) -> list[int]:
    """Return bit masks such that any two fingerprints within the radius match under at least one.

    With ``radius + m`` bands, at least ``m`` bands must be identical. ``m`` is the smallest value,
    up to ``_MAX_MATCHING_BANDS``, that gives each mask enough bits to address ``n_buckets``.
    """
    if not 0 <= radius <= _FINGERPRINT_BITS - _MAX_MATCHING_BANDS:
        raise ValueError(
            f"the radius must be 0 to {_FINGERPRINT_BITS - _MAX_MATCHING_BANDS} bits: {radius}"
        )
    m = 1
    while (
        m < _MAX_MATCHING_BANDS
        and 2 ** (_FINGERPRINT_BITS // (radius + m) * m) < n_buckets
    ):
        m += 1
    bands = [
        sum(1 << bit for bit in range(band, _FINGERPRINT_BITS, radius + m))
        for band in range(radius + m)
    ]
    return [sum(selected_bands) for selected_bands in combinations(bands, m)]


def find_candidate_tile_pairs(
    left: np.ndarray, right: np.ndarray, radius: int
) -> list[list[int]]:
    """Return the start offsets of the tile pairs that could contain a match.

    Both inputs must be sorted by popcount. The difference between two fingerprints' popcounts is a
    lower bound on their Hamming distance.
    """

    def get_popcount_bounds(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        popcounts = np.bitwise_count(fingerprints).astype(np.int64)
        tile_starts = np.arange(0, len(fingerprints), TILE_ROWS)
        return (
            popcounts[tile_starts],
            popcounts[np.minimum(tile_starts + TILE_ROWS, len(fingerprints)) - 1],
        )

    (left_low, left_high), (right_low, right_high) = get_popcount_bounds(
        left
    ), get_popcount_bounds(right)
    min_distances = np.maximum(
        left_low[:, None] - right_high, right_low - left_high[:, None]
    )
    return (np.argwhere(min_distances <= radius) * TILE_ROWS).tolist()


def _compute_component_ids(
    fingerprints: DataFrame, row_key: Column, radius: int, rows_per_bucket: int
) -> DataFrame:
    """Return (fingerprint, leader): the lowest row key in each distinct fingerprint's component."""
    distinct = materialize_to_parquet(
        fingerprints.groupBy("fingerprint").agg(F.min(row_key).alias("own")),
        "fingerprints",
    )
    edges = find_near_duplicate_edges(
        distinct.select("fingerprint"), radius, rows_per_bucket
    ).distinct()
    labels = compute_component_labels(edges.toDF("user_a", "user_b")).toDF(
        "fingerprint", "label"
    )
    labeled = materialize_to_parquet(
        labels.join(distinct, "fingerprint"), "linked-fingerprints"
    )
    min_key_by_label = labeled.groupBy("label").agg(F.min("own").alias("lowest"))
    min_key_by_fingerprint = lookup_join(labeled, min_key_by_label, "label").select(
        "fingerprint", "lowest"
    )
    component_ids = distinct.join(min_key_by_fingerprint, "fingerprint", "left")
    return component_ids.select(
        "fingerprint", F.coalesce("lowest", "own").alias("leader")
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words.of(pc.ascii_lower(texts))
    widths = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(words.counts > 0, words.counts - widths + 1, 0)
    starts = concat_ranges(words.starts(), n_shingles)
    shingles = words.passages(starts, starts + np.repeat(widths, n_shingles))
    shingle_hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )

    # A per-text histogram of each hash byte gives the counts for eight bits at once.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], 1, bitorder="little"
    )
    histogram_offsets = np.repeat(np.arange(len(texts)) * 256, n_shingles)
    bit_counts = [
        np.bincount(histogram_offsets + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte in shingle_hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def _link_near_duplicates(group: pa.Table, radius: int) -> pa.Table:
    """Compare a sub-bucket with itself or another and return (component root, member) edges."""
    fingerprints = group["fingerprint"].to_numpy().view(np.uint64)
    is_right = group["slab"].to_numpy() != group["low"].to_numpy()
    fingerprints = fingerprints[
        np.lexsort((fingerprints, np.bitwise_count(fingerprints), is_right))
    ]
    left = fingerprints[: np.count_nonzero(~is_right)]
    is_self_join = group["low"][0] == group["high"][0]
    right_offset = 0 if is_self_join else len(left)
    right = fingerprints[right_offset:]
    root = np.arange(len(fingerprints))
    for i, j in find_candidate_tile_pairs(left, right, radius):
        if is_self_join and j < i:
            continue
        distances = np.bitwise_count(
            left[i : i + TILE_ROWS, None] ^ right[j : j + TILE_ROWS]
        )
        if distances.min() <= radius:
            a, b = np.nonzero(distances <= radius)
            root = merge_components(root, a + i, b + j + right_offset)
    non_roots = np.flatnonzero(root != np.arange(len(fingerprints)))
    signed = fingerprints.view(np.int64)
    return pa.table({"a": signed[root[non_roots]], "b": signed[non_roots]})
