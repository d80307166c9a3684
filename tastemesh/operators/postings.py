"""Candidate generation for long histories, by counting overlaps in an inverted index of raters.

A long history has too many subsets for signatures and too many movies for a bitmap. Instead, a
block of long histories receives the *postings* (rater ids) of its movies, and counts how often each
rater occurs for each member. A user's few very popular movies (``n_hits``) are not indexed, since
they would match nearly everyone; the count assumes that they are shared. A rater becomes a partner
as soon as one member reaches the minimum overlap, so that rater's postings are then dropped. When
tastes are similar, the first few members resolve nearly all raters.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.functions import arrays
from tastemesh.operators.keyed import stack
from tastemesh.operators.tiles import (
    BlockSplitter,
    uniform_hash_sql,
    map_tiles,
    hash_to_part_sql,
)
from tastemesh.parallel import run_concurrently
from tastemesh.settings import Limits
from tastemesh.sources.workspace import checkpoint_with

# Shuffling one posting to a block takes about as long as this many pairwise signature tests.
TESTS_PER_POSTING = 32


def posting_partners(
    histories: DataFrame, target_filter: str, short_filter: str, min_overlap: int
) -> DataFrame:
    """Return (block, user_id) for each block's candidate partners in later blocks.

    Args:
        histories: unsliced histories, each with a ``block``.
        target_filter: SQL predicate selecting the users to find partners for.
        short_filter: SQL predicate selecting histories that need not be compared with each other.
            They must not share a block with other histories.
    """
    spark = histories.sparkSession
    limits = Limits.of(histories.sparkSession)
    pruned = _drop_popular_movies(
        histories.withColumn("short", F.expr(short_filter)), min_overlap, limits
    )
    user_movies = pruned.selectExpr("*", "posexplode(movie_ids) AS (place, movie_id)")

    def plan_blocks() -> tuple[DataFrame, BlockSplitter]:
        requested = user_movies.filter(target_filter).selectExpr(
            "block", "short", "movie_id", "audiences[place] n"
        )
        requested, total_load = checkpoint_with(
            requested.distinct(), "coalesce(sum(n), 0)"
        )
        return requested, BlockSplitter(requested, limits.tile_rows, "n", total_load)

    plan_movies = partial(
        BlockSplitter, user_movies, limits.tile_partners, key="movie_id"
    )
    (block_movies, block_splitter), movie_splitter = run_concurrently(
        spark, plan_blocks, plan_movies
    )
    members = pruned.filter(target_filter).selectExpr(
        "block", "block AS home", "n_hits", "movie_ids"
    )
    return map_tiles(
        partial(_count_posting_overlaps, min_overlap=min_overlap),
        "block long, user_id long",
        members=block_splitter.replicate(members),
        postings=_partition_by_rater(
            block_splitter.with_parts(
                _build_postings(user_movies, block_movies, movie_splitter)
            )
        ),
    )


def select_postings_blocks(histories: DataFrame, min_overlap: int) -> DataFrame:
    """Return each ``block`` of short histories for which postings are cheaper than signatures.

    With signatures, a movie's raters are tested once per member who has a signature starting with
    that movie. With postings they are sent only once, which is cheaper when the members rate mostly
    the same movies.
    """
    with_counts = histories.withColumn(
        "n_signatures", F.size("movie_ids") - (min_overlap - 1)
    )
    pruned = _drop_popular_movies(
        with_counts, min_overlap, Limits.of(histories.sparkSession)
    )
    return (
        pruned.selectExpr("*", "posexplode(movie_ids) AS (place, movie_id)")
        .groupBy("block", "movie_id", F.expr("audiences[place] AS audience"))
        .agg(F.expr("count_if(place < n_signatures) AS n_testing"))
        .groupBy("block")
        .agg(F.expr(f"sum(audience * (n_testing - {TESTS_PER_POSTING})) AS saving"))
        .filter("saving > 0")
        .select("block")
    )


def _drop_popular_movies(
    histories: DataFrame, min_overlap: int, limits: Limits
) -> DataFrame:
    """Drop each history's last ``n_hits`` movies, which are far more popular than the rest.

    ``n_hits`` is always less than ``min_overlap``.
    """
    threshold_sql = (
        f"greatest(2 * element_at(audiences, -{min_overlap}), {limits.tile_partners})"
    )
    with_counts = histories.selectExpr(
        "*", f"size(filter(audiences, a -> a > {threshold_sql})) AS n_hits"
    )
    return with_counts.withColumn(
        "movie_ids", F.expr("slice(movie_ids, 1, size(movie_ids) - n_hits)")
    )


def _build_postings(
    user_movies: DataFrame, block_movies: DataFrame, movies: BlockSplitter
) -> DataFrame:
    """Return (block, movie_id, raters): each block's movies with chunks of later blocks' raters."""
    raters = user_movies.select("movie_id", "user_id", "block", "n_hits", "short")
    short_flags_sql = "explode(if(short, array(false), array(false, true))) AS short"
    requests = block_movies.selectExpr("movie_id", "block", short_flags_sql)
    rater_sql = f"struct({uniform_hash_sql('user_id')} AS draw, user_id, block, n_hits)"
    rater = F.expr(f"if(user_id IS NULL, NULL, {rater_sql})")
    requesting_blocks = F.expr(
        "collect_set(if(user_id IS NULL, block, NULL)) AS blocks"
    )
    return (
        stack([movies.down(raters, "user_id"), movies.across(requests, "block")])
        .repartition("movie_id", "short", "part", "lane")
        .groupBy("movie_id", "short", "part", "lane")
        .agg(F.sort_array(F.collect_list(rater)).alias("raters"), requesting_blocks)
        .selectExpr("movie_id", "raters", "explode(blocks) AS block")
        .selectExpr(
            "block",
            "movie_id",
            "filter(raters, rater -> rater.block > block) AS raters",
        )
    )


def _partition_by_rater(postings: DataFrame) -> DataFrame:
    """Assign postings a ``part``, partitioning split blocks by rater so no count spans tiles."""
    part_exprs = [
        hash_to_part_sql(f"raters[place - {offset}].draw") for offset in (1, 2)
    ]
    boundaries_sql = f"filter(sequence(1, size(raters)), place -> place = 1 OR {part_exprs[0]} <> {part_exprs[1]})"
    starts_sql = f"CASE WHEN size(raters) = 0 THEN NULL WHEN parts = 1 THEN array(1) ELSE {boundaries_sql} END"
    length_sql = "coalesce(get(starts, no + 1), size(raters) + 1) - start"
    chunks_sql = f"transform(starts, (start, no) -> slice(raters, start, {length_sql}))"
    return (
        postings.withColumn("starts", F.expr(starts_sql))
        .selectExpr("block", "parts", "movie_id", f"explode({chunks_sql}) AS piece")
        .withColumn("part", F.expr(hash_to_part_sql("piece[0].draw")))
        .select("block", "part", "movie_id", "piece.user_id", "piece.n_hits")
    )


def _count_posting_overlaps(members, postings, min_overlap: int):
    """Yield a tile's raters whose overlap with any member, plus ``n_hits``, reaches the minimum."""
    if not len(postings):
        return
    postings = postings.sort_by("movie_id")
    row_idx, user_ids, n_popular = arrays.flatten(postings, "user_id", "n_hits")
    user_ids, first_idx, rater_idx = np.unique(
        user_ids, return_index=True, return_inverse=True
    )
    posting_movie_ids = postings["movie_id"].to_numpy()[row_idx]
    n_popular = n_popular[first_idx]

    is_candidate = np.zeros(len(user_ids), bool)
    n_processed = 0
    while n_processed < len(members) and len(rater_idx):
        # Batches double in size, so the postings are filtered only a logarithmic number of times.
        batch = members[n_processed : 2 * n_processed + 1]
        for member_n_popular, matched, counts in _meetings(
            batch, posting_movie_ids, rater_idx
        ):
            # Both users' popular movies are suffixes of the same sort order, so the larger of the
            # two counts is an upper bound on the shared movies that were not indexed.
            is_candidate[
                matched[
                    counts + np.maximum(n_popular[matched], member_n_popular)
                    >= min_overlap
                ]
            ] = True
        unresolved = ~is_candidate[rater_idx]
        posting_movie_ids = posting_movie_ids[unresolved]
        rater_idx = rater_idx[unresolved]
        n_processed += len(batch)
    yield np.full(is_candidate.sum(), members["home"][0].as_py()), user_ids[
        is_candidate
    ]


def _meetings(
    members, posting_movie_ids: np.ndarray, rater_idx: np.ndarray
) -> Iterator[tuple]:
    """Yield each member's ``n_hits``, the raters of their movies, and each rater's overlap count."""
    row_idx, movie_ids = arrays.flatten(members, "movie_ids")
    starts = posting_movie_ids.searchsorted(movie_ids)
    lengths = posting_movie_ids.searchsorted(movie_ids, "right") - starts
    for member_idx, n_popular in enumerate(members["n_hits"].to_pylist()):
        member_slice = arrays.slice_sorted_range(
            row_idx, slice(member_idx, member_idx + 1)
        )
        matched = rater_idx[
            arrays.concat_ranges(starts[member_slice], lengths[member_slice])
        ]
        yield n_popular, *np.unique(matched, return_counts=True)
