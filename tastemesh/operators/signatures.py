"""Candidate generation for overlapping short histories: subset signatures and a bitmap filter.

Histories are sorted from the least to the most rated movie. Of ten movies that two users share, the
first has nine more after it in both histories (prefix filtering; Chaudhuri, Ganti and Kaushik,
2006), the second eight, and so on. A *signature* is a few movies that could be the first shared
ones. It starts as one movie, and is extended when very many users have it. Users with a common
signature are compared pairwise in the join condition, so that only likely matches are emitted.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.functions.bitmaps import (
    BITMAP_COLUMNS,
    overlap_upper_bound,
    build_suffix_bitmaps,
)
from tastemesh.operators.keyed import broadcast_if_small, lookup_join, stack
from tastemesh.operators.tiles import BlockSplitter
from tastemesh.settings import Limits
from tastemesh.sources.workspace import checkpoint, checkpoint_with

# Building and shuffling one signature takes about as long as this many pairwise comparisons.
TESTS_PER_SIGNATURE = 512


def signature_partners(
    histories: DataFrame, probe_condition: str, min_overlap: int, miss_rate: float = 0.0
) -> DataFrame:
    """Return (block, user_id), with duplicates, for each block's candidate matches in later blocks.

    Args:
        histories: short histories, each with a ``block``.
        probe_condition: a SQL predicate that selects the users to find matches for.
        miss_rate: the maximum probability that any one matching pair is missed.
    """
    n_remaining = min_overlap - 1
    user_columns = (
        "block",
        "user_id",
        f"{probe_condition} AS seeks",
        "needs",
        "rate",
        "movie_ids",
    )
    positions = build_suffix_bitmaps(
        _with_sampling_rate(histories, min_overlap, miss_rate)
    )
    positions = positions.selectExpr(
        *user_columns, "after", "movie_id AS signature", *BITMAP_COLUMNS
    )
    prefixes = positions.filter(f"after >= {n_remaining}")
    (singletons, *extended), max_group_size = build_signatures(
        prefixes, n_remaining, "seeks"
    )
    probe_rows = index_rows = stack([singletons, *extended])
    if miss_rate:
        sample_condition = (
            f"pmod(xxhash64(user_id, signature), {2**30}) < rate * {2**30}"
        )
        sampled = positions.filter(
            f"needs < {n_remaining} AND after >= needs AND {sample_condition}"
        )
        probe_rows = stack([probe_rows.filter(f"needs = {n_remaining}"), sampled])
        index_rows = stack([positions, *extended])
        max_group_size = math.inf

    limit = Limits.of(histories.sparkSession).tile_partners
    splitter = BlockSplitter(index_rows, limit, total=max_group_size, key="signature")
    a = splitter.across(probe_rows.filter("seeks"), "user_id").alias("a")
    b = splitter.down(index_rows, "user_id").alias("b")
    pairs = a.join(b.hint("merge"), ["signature", "part", "lane"]).filter(
        "a.block < b.block"
    )
    return pairs.filter(overlap_upper_bound("a", "b") >= F.col("a.needs")).select(
        "a.block", "b.user_id"
    )


def _with_sampling_rate(
    histories: DataFrame, min_overlap: int, miss_rate: float
) -> DataFrame:
    """Add each user's movie sampling ``rate`` and ``needs``, the overlap required after a sample.

    If a user skips only their h most popular movies, each match shares ``min_overlap - h`` others
    with h more after them, and one of those must be sampled. A longer prefix therefore allows a
    lower sampling rate. Each user gets the h that minimises the expected number of comparisons; the
    largest h is the exact search.
    """
    if not miss_rate:
        return histories.selectExpr("*", f"{min_overlap - 1} AS needs", "1D AS rate")
    rates = [
        1 - miss_rate ** (1 / (min_overlap - h)) for h in range(min_overlap - 1)
    ] + [1.0]
    rates = f"array({', '.join(f'{rate}D' for rate in rates)})"
    n_raters_sql = "aggregate(slice(audiences, 1, size(audiences) - h), 0L, (sum, next) -> sum + next)"
    with_costs = histories.selectExpr(
        "*", f"transform({rates}, (rate, h) -> rate * {n_raters_sql}) AS costs"
    )
    with_plan = with_costs.selectExpr(
        "*", "int(array_position(costs, array_min(costs)) - 1) AS needs"
    )
    return with_plan.selectExpr(*histories.columns, "needs", f"{rates}[needs] AS rate")


def build_signatures(
    rows: DataFrame, max_extensions: int, probe_condition: str = "true"
) -> tuple[list[DataFrame], float]:
    """Return the signatures of each length, and an upper bound on the users per signature.

    A signature is replaced by longer ones where that saves work. The saving is measured, since
    users with nearly the same movies stay in one group at any length. Only rows that satisfy
    ``probe_condition`` initiate comparisons.
    """
    finalized = []
    max_sizes = []
    n_comparisons_sql = f"double(count(*)) * count_if({probe_condition})"
    for n_remaining in range(max_extensions, 0, -1):
        budget_sql = f"{n_comparisons_sql} - {TESTS_PER_SIGNATURE} * sum(after - {n_remaining - 1}) AS budget"
        groups = rows.groupBy("signature").agg(
            F.expr(budget_sql), F.expr("count(*) AS n")
        )
        groups, n_hot, max_size = checkpoint_with(
            groups, "count_if(budget > 0)", "max(n)"
        )
        max_sizes.append(max_size or 0)
        if not n_hot:
            break
        hot_signatures = groups.filter("budget > 0").drop("n")
        extended = _extend_signatures(
            lookup_join(rows, broadcast_if_small(hot_signatures, n_hot), "signature"),
            n_remaining,
        )
        sizes = extended.groupBy("shorter", "budget", "signature")
        sizes = checkpoint(
            sizes.agg(
                F.expr("count(*) AS n"), F.expr(f"{n_comparisons_sql} AS n_tests")
            )
        )
        comparison_counts = sizes.groupBy("shorter", "budget").agg(
            F.sum("n_tests").alias("n_tests")
        )
        replaced = comparison_counts.filter("n_tests < budget").select("shorter")
        replaced, n_replaced = checkpoint_with(replaced, "count(*)")
        if not n_replaced:
            break
        replaced = broadcast_if_small(replaced, n_replaced)
        finalized.append(
            lookup_join(rows, replaced.toDF("signature"), "signature", "left_anti")
        )
        shared_signatures = lookup_join(
            sizes.filter("n > 1"), replaced, "shorter"
        ).select("signature")
        rows = checkpoint(
            lookup_join(extended, shared_signatures, "signature", "left_semi").select(
                rows.columns
            )
        )
    return [*finalized, rows], max(max_sizes, default=math.inf)


def _extend_signatures(rows: DataFrame, n_remaining: int) -> DataFrame:
    """Extend each signature with every later movie that has at least ``n_remaining - 1`` after it."""
    suffix_lengths = F.expr(f"explode(sequence({n_remaining - 1}, after - 1))")
    signature = F.expr("xxhash64(shorter, element_at(movie_ids, -after - 1))")
    rows = rows.withColumnRenamed("signature", "shorter")
    return rows.withColumn("after", suffix_lengths).withColumn("signature", signature)
