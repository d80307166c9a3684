"""Mix sources by target weight, interleaved so any range of the output approximates the weights."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemesh.llm.staging import (
    HASH_BUCKET_BITS,
    hash_range_bucket,
    materialize_to_parquet,
    with_prefix_sum,
)
from tastemesh.llm.words import text_or_empty, words
from tastemesh.operators.keyed import broadcast_if_small, lookup_join
from tastemesh.operators.numbering import with_row_number
from tastemesh.settings import SEED

BLOCK_TOKENS = 2_048

# Bin size, in consecutive points, for the range join between schedule points and sources.
_POINTS_PER_CELL = 256

# Target number of tokens per task when joining or sorting whole documents.
_TASK_TOKENS = 3_000_000


@dataclass(frozen=True)
class Mix:
    """A training order and its mapping to the input documents.

    Attributes:
        documents: (row_id, row, size, source_id), where ``row`` is a struct of the kept columns.
        sources: (source_id, source, source_size, target).
        pieces: (slot, source_id, row_id, epoch, position, start, length). Blocks are read in
            ``slot`` order; slots are not contiguous. Each piece places ``length`` tokens of a
            document, beginning with token ``start``, at offset ``position`` in its block.
        n_tasks: number of tasks needed to bound each task's share of the documents or the mix.
    """

    documents: DataFrame
    sources: DataFrame
    pieces: DataFrame
    n_tasks: int

    def usage(self) -> DataFrame:
        """Return (doc_id, size, source_size, target, taken, source, first_slot) per input row."""
        usage_by_row = self.pieces.groupBy("row_id").agg(
            F.sum("length").alias("taken"), F.min("slot").alias("first_slot")
        )
        return (
            lookup_join(self.documents, self.sources, "source_id")
            .join(usage_by_row, "row_id", "left")
            .fillna({"taken": 0})
            .select(
                "row.doc_id",
                "size",
                "source_size",
                "target",
                "taken",
                "source",
                "first_slot",
            )
        )

    def whole_documents(self) -> DataFrame:
        """Return each document's kept columns, once per time it is sampled, in training order.

        Copies are ordered by the scheduled position of their first token. The document truncated
        at a source's target is included if at least half of it is sampled. When written as a table,
        the files and their rows preserve this order; see ``staging.with_row_position``.
        """
        copies = self.pieces.groupBy("row_id", "epoch").agg(
            F.sum("length").alias("taken"),
            F.min("slot").alias("slot"),
            F.min_by("position", "slot").alias("position"),
        )
        join_inputs = self.documents, materialize_to_parquet(copies, "mix-copies")
        documents, copies = (
            df.repartition(self.n_tasks, "row_id") for df in join_inputs
        )
        sampled = documents.join(copies.hint("shuffle_hash"), "row_id").filter(
            "2 * taken >= size"
        )
        range_partitioned = sampled.repartitionByRange(self.n_tasks, "slot", "position")
        return range_partitioned.sortWithinPartitions("slot", "position").select(
            "row.*"
        )


def assign_cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return (source, weight), cycling ``pattern`` over sources in code point order, nulls last."""
    sources = documents.select("source").distinct()
    numbered = with_row_number(sources, [F.asc_nulls_last("source")], "number")
    pattern_index = ((F.col("number") - 1) % len(pattern)).cast("int")
    return numbered.select(
        "source", F.lit(list(map(float, pattern)))[pattern_index].alias("weight")
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    total: float = 1.0,
    max_epochs: float = 1.0,
    keep: Sequence[str] = ("doc_id",),
    size: Column | None = None,
    block_tokens: int = BLOCK_TOKENS,
    seed: int = SEED,
) -> Mix:
    """Allocate ``total`` times the corpus's token count across the ``source`` values, by weight.

    Each target is capped at ``max_epochs`` times its source's size, and the excess is redistributed
    to the other sources by weight. Each source's documents are shuffled, concatenated, repeated and
    split into equal-sized blocks up to its target, rounded to the nearest token. A van der Corput
    sequence then assigns the training order's slots to sources, and a source's nth slot gets its
    nth block.

    Null is treated as a regular source. Sources without a positive weight and documents without
    tokens are never sampled. Duplicate rows are treated as separate documents. The result is
    deterministic, except that rows with the same id, source and size may swap positions. A very
    long text is counted in full and spans as many blocks as it needs.

    Args:
        weights: (source, weight). Multiple weights for the same source are summed.
        keep: the columns to retain in the result, or ``["*"]`` for all.
        size: each row's token count; defaults to the word count of ``text``, or 0 for null.
    """
    size = (
        F.size(words(text_or_empty())) if size is None else F.greatest(size, F.lit(0))
    )
    rows = documents.select(
        F.monotonically_increasing_id().alias("row_id"),
        F.struct(*keep).alias("row"),
        size.cast("long").alias("size"),
        F.xxhash64("doc_id", F.lit(seed)).alias("luck"),
        "source",
    )
    rows = materialize_to_parquet(
        rows.withColumn("luck", F.xxhash64("luck", "size")), "mix-documents"
    )
    sources = materialize_to_parquet(
        _compute_quotas(rows, weights, total, max_epochs, block_tokens), "mix-sources"
    )
    total_exprs = (
        "count(*)",
        "sum(n_blocks)",
        "greatest(sum(source_size), sum(quota), 1)",
    )
    n_sources, n_blocks, n_tokens = sources.selectExpr(*total_exprs).first()
    source_lookup = sources.select(
        F.col("source").alias("name"), "source_id", "source_size", "quota"
    )
    rows = rows.join(
        broadcast_if_small(source_lookup, n_sources),
        F.col("source").eqNullSafe(F.col("name")),
    )
    schedule = build_source_schedule(sources, n_blocks or 0)
    pieces = _blocks(rows, max_epochs, block_tokens).join(
        schedule, ["source_id", "block"]
    )
    return Mix(
        rows.select("row_id", "row", "size", "source_id"),
        sources.select("source_id", "source", "source_size", "target"),
        pieces.select(
            "slot", "source_id", "row_id", "epoch", "position", "start", "length"
        ),
        math.ceil(n_tokens / _TASK_TOKENS),
    )


def build_source_schedule(sources: DataFrame, n_blocks: int) -> DataFrame:
    """Return (slot, source_id, block), given each source's ``n_blocks`` and ``blocks_before``.

    A slot's van der Corput point is its bit-reversed index. Cumulative block counts give each
    source a range of points, and points beyond the last range are skipped. Each point occurs once,
    so every source gets exactly one slot per block, evenly spread across the schedule.
    """
    n_bits = max(1, (n_blocks - 1).bit_length())
    bit_reversal_sql = " | ".join(
        f"shiftleft(shiftright(id, {n}) & 1, {n_bits - 1 - n})" for n in range(n_bits)
    )
    points = sources.sparkSession.range(2**n_bits).selectExpr(
        "id AS slot", f"{bit_reversal_sql} AS point"
    )
    intervals = sources.filter("n_blocks > 0").selectExpr(
        "source_id", "blocks_before AS first", "blocks_before + n_blocks - 1 AS last"
    )
    cells = F.explode(
        F.expr(f"sequence(first DIV {_POINTS_PER_CELL}, last DIV {_POINTS_PER_CELL})")
    )
    slots = (
        points.withColumn("cell", F.expr(f"point DIV {_POINTS_PER_CELL}"))
        .join(intervals.withColumn("cell", cells), "cell")
        .filter("point BETWEEN first AND last")
        .select("slot", "source_id")
    )
    slot_bucket = F.shiftright("slot", max(n_bits - HASH_BUCKET_BITS, n_bits // 2))
    return with_prefix_sum(
        slots, "block", F.lit(1), ["source_id"], slot_bucket, ["slot"]
    )


def _compute_quotas(
    rows: DataFrame,
    weights: DataFrame,
    total: float,
    max_epochs: float,
    block_tokens: int,
) -> DataFrame:
    """Compute each source's size, token target and quota, block count and block offset."""
    size_rows = rows.select("source", "size", F.lit(0.0).alias("weight"))
    weight_rows = weights.select(
        "source", F.lit(None), F.greatest("weight", F.lit(0.0))
    )
    sources = (
        size_rows.union(weight_rows)
        .groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.sum("weight").alias("weight"))
        .filter("source_size IS NOT NULL")
        .withColumns(
            {"source_id": F.monotonically_increasing_id(), "luck": F.xxhash64("source")}
        )
    )
    sources = materialize_to_parquet(sources, "source-sizes")
    cap = (max_epochs * F.col("source_size")).cast("double")
    target = F.least(
        cap, _solve_tokens_per_weight(sources, cap, total) * F.col("weight")
    )
    sources = (
        sources.withColumn("target", target)
        .withColumn("quota", F.round("target").cast("long"))
        .withColumn(
            "n_blocks", F.expr(f"(quota + {block_tokens - 1}) DIV {block_tokens}")
        )
    )
    return with_prefix_sum(
        sources,
        "blocks_before",
        F.col("n_blocks"),
        [],
        hash_range_bucket("luck"),
        ["luck", "source"],
    )


def _solve_tokens_per_weight(sources: DataFrame, cap: Column, total: float) -> float:
    """Find the tokens per unit of weight by water-filling, until no more sources hit their cap."""
    tokens_per_weight, n_capped = 0.0, -1
    while True:
        is_capped = cap <= tokens_per_weight * F.col("weight")
        stats = sources.agg(
            F.sum("source_size").alias("size"),
            F.count_if(is_capped).alias("n_capped"),
            F.sum(F.when(is_capped, cap).otherwise(0)).alias("taken"),
            F.sum(F.when(~is_capped, F.col("weight"))).alias("open_weight"),
        ).first()
        if stats.n_capped <= n_capped or not stats.open_weight:
            return tokens_per_weight
        tokens_per_weight = (total * stats.size - stats.taken) / stats.open_weight
        n_capped = stats.n_capped


def _blocks(rows: DataFrame, max_epochs: float, block_tokens: int) -> DataFrame:
    """Split documents at each source's block boundaries, returning one row per piece."""
    rows = rows.filter("size > 0").drop("row", "source", "name")
    rows_with_offsets = with_prefix_sum(
        rows,
        "offset",
        F.col("size"),
        ["source_id"],
        hash_range_bucket("luck"),
        ["luck", "row_id"],
    )
    block_range_sql = (
        f"sequence(begin DIV {block_tokens}, (end - 1) DIV {block_tokens})"
    )
    block_begin = F.col("block") * block_tokens
    piece_begin = F.greatest("begin", block_begin)
    return (
        rows_with_offsets.withColumn(
            "epoch", F.explode(F.lit(list(range(math.ceil(max_epochs)))))
        )
        .withColumn("begin", F.expr("epoch * source_size + offset"))
        .withColumn("end", F.expr("least(begin + size, quota)"))
        .filter("begin < end")
        .withColumn("block", F.explode(F.expr(block_range_sql)))
        .withColumn("position", piece_begin - block_begin)
        .withColumn("start", piece_begin - F.col("begin"))
        .withColumn("length", F.least("end", block_begin + block_tokens) - piece_begin)
    )
