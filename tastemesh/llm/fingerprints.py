"""FracMinHash document fingerprints: keep every shingle hash below a fixed fraction of the hash range.

The sketch grows with its text, which supports containment queries for a short text in a very long
one, and the sketch of several texts is the union of their sketches (Broder, 1997; Irber et al.,
2022). Only built-in Spark functions are used.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemesh.llm.staging import materialize_to_parquet
from tastemesh.llm.words import evaluate_once, text_or_empty, words

SHINGLE_WORDS = 5
SAMPLE_FRACTION = 1 / 4
RANGE_BYTES = 16 << 20

_HASH_BITS = 63
_ROWS_PER_PARTITION = 2**33


def fingerprint(
    text: Column, shingle_words: int = SHINGLE_WORDS, fraction: float = SAMPLE_FRACTION
) -> Column:
    """Return a struct of the sorted, sampled shingle ``hashes`` and a ``digest`` of all words.

    Shingles are n-grams of lowercased words; a text shorter than ``shingle_words`` is one shingle.
    A null text is treated as empty and has no hashes. Time and memory scale with text length, which
    is not capped.

    Comparisons are estimates unless ``fraction`` is 1. A text of n shingles retains no hashes with
    probability ``(1 - fraction) ** n``; equality can then only be checked through the digest.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"the fraction must be above 0 and at most 1: {fraction}")
    max_hash = int(fraction * 2**_HASH_BITS) - 1

    def build_sketch(tokens: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            shingle = (F.get(tokens, start + n) for n in range(shingle_words))
            return F.shiftrightunsigned(F.xxhash64(*shingle), 64 - _HASH_BITS)

        starts = F.sequence(
            F.lit(0), F.greatest(F.size(tokens) - shingle_words, F.lit(0))
        )
        starts = F.when(F.size(tokens) > 0, starts).otherwise(F.array())
        retained = F.filter(
            F.transform(starts, hash_shingle), lambda value: value <= max_hash
        )
        return F.struct(
            F.xxhash64(tokens).alias("digest"),
            F.sort_array(F.array_distinct(retained)).alias("hashes"),
        )

    return evaluate_once(words(F.lower(F.coalesce(text, F.lit("")))), build_sketch)


def fingerprint_documents(documents: DataFrame, **options) -> DataFrame:
    """Return (doc_id, fingerprint) for every row, including duplicates and null ids. No shuffle."""
    return documents.select(
        "doc_id", fingerprint(F.col("text"), **options).alias("fingerprint")
    )


def with_next_document(
    documents: DataFrame, range_bytes: int = RANGE_BYTES, **options
) -> DataFrame:
    """Pair each row with the next by id, returning (doc_id, text, fingerprint, next_text, near_next).

    ``near_next`` is the row's ``containment`` in the next row. The last row wraps around to the
    first. Null ids sort last and ties are broken by text hash, so duplicate rows are adjacent. A
    null text is treated as empty, and empty input produces empty output.

    Rows are range-partitioned into about ``range_bytes`` each. Only the first row of each partition
    is replicated to the previous one, so each text is fingerprinted about once.
    """
    texts = documents.select("doc_id", text_or_empty()).withColumn(
        "digest", F.xxhash64("text")
    )
    n_bytes = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    # Salt with the source partition id so that a heavily duplicated row can span several ranges.
    sort_keys = F.asc_nulls_last("doc_id"), "digest", "origin"
    texts = texts.withColumn("origin", F.spark_partition_id())
    partitioned = texts.repartitionByRange(math.ceil(n_bytes / range_bytes), *sort_keys)
    is_first_row = f"monotonically_increasing_id() % {_ROWS_PER_PARTITION} = 0 AS opens"
    partitioned = partitioned.sortWithinPartitions(*sort_keys)
    partitioned = materialize_to_parquet(
        partitioned.selectExpr("*", "spark_partition_id() AS range", is_first_row),
        "id-ranges",
    )

    n_ranges = (partitioned.agg(F.max("range")).first()[0] or 0) + 1
    window = Window.partitionBy("range").orderBy("visiting", *sort_keys)
    lead_cols = {
        f"next_{name}": F.lead(name).over(window) for name in ("text", "fingerprint")
    }
    return (
        partitioned.withColumn("visiting", F.expr("explode(sequence(0, int(opens)))"))
        .withColumn("range", F.expr(f"pmod(range - visiting, {n_ranges})"))
        .repartitionById(n_ranges, "range")
        .withColumn("fingerprint", fingerprint(F.col("text"), **options))
        .withColumns(lead_cols)
        .filter("visiting = 0")
        .withColumn(
            "near_next", containment(F.col("fingerprint"), F.col("next_fingerprint"))
        )
        .select("doc_id", "text", "fingerprint", "next_text", "near_next")
    )


def compare_with_edits(df: DataFrame, **options) -> DataFrame:
    """Compare each row's ``fingerprint`` with that of its ``edited_text``.

    Adds ``edited_fingerprint``, the original's ``containment`` in it as ``near_edited``, and their
    ``resemblance`` as ``resemblance_edited``.
    """
    fingerprint_cols = F.col("fingerprint"), F.col("edited_fingerprint")
    df = df.withColumn(
        "edited_fingerprint", fingerprint(F.col("edited_text"), **options)
    )
    return df.withColumns(
        {
            "near_edited": containment(*fingerprint_cols),
            "resemblance_edited": resemblance(*fingerprint_cols),
        }
    )


def containment(part: Column, whole: Column) -> Column:
    """Estimate the fraction, from 0 to 1, of the shingles in ``part`` that also occur in ``whole``."""
    return _estimate_overlap_ratio(F.size(part["hashes"]), part, whole)


def resemblance(a: Column, b: Column) -> Column:
    """Estimate the Jaccard similarity of two texts' shingles."""
    return _estimate_overlap_ratio(
        F.size(F.array_union(a["hashes"], b["hashes"])), a, b
    )


def merge(a: Column, b: Column) -> Column:
    """Return the union of two fingerprints. The digest is null unless both digests match."""
    digest = F.when(a["digest"] == b["digest"], a["digest"])
    union = F.sort_array(F.array_union(a["hashes"], b["hashes"]))
    return F.struct(digest.alias("digest"), union.alias("hashes"))


def fingerprint_to_hex(sketch: Column) -> Column:
    """Format a fingerprint in lowercase hexadecimal as ``digest:hash,hash,...``."""
    hex_hashes = F.array_join(
        F.transform(sketch["hashes"], lambda value: F.hex(value)), ","
    )
    return F.lower(
        F.concat(F.coalesce(F.hex(sketch["digest"]), F.lit("")), F.lit(":"), hex_hashes)
    )


def _estimate_overlap_ratio(total: Column, a: Column, b: Column) -> Column:
    """Divide the shared hash count by ``total``, falling back to digest equality if it is zero."""
    n_shared = F.size(F.array_intersect(a["hashes"], b["hashes"]))
    digests_match = F.coalesce(a["digest"] == b["digest"], F.lit(False))
    return F.coalesce(F.try_divide(n_shared, total), digests_match.cast("double"))
