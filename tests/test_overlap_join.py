"""The overlap join matches a dense reference, compares each pair once and shuffles few histories."""

from collections import Counter
from dataclasses import replace
from math import comb

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tastemesh.functions.bitmaps import overlap_upper_bound, build_suffix_bitmaps
from tastemesh.operators import postings, signatures
from tastemesh.operators.partners import HistoryBlocks
from tastemesh.operators.prolific_pairs import HeavyUserPairs
from tastemesh.operators.ratings import get_rated_pairs
from tastemesh.operators.similarity import (
    Comparison,
    count_overlaps,
    explode_neighbour_lists,
)
from tastemesh.parallel import run_concurrently
from tastemesh.settings import Limits
from tastemesh.sources.workspace import checkpoint
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.crowds import generate_popular_movie_ratings, matrix_to_ratings_df

K = 7


def make_skewed_matrix() -> np.ndarray:
    """Build ratings for light, medium and heavy users with a few hot movies; NaN means unrated."""
    rng = np.random.default_rng(2)
    density = rng.choice([0.1, 0.2, 0.35, 0.9], (150, 1), p=[0.4, 0.35, 0.22, 0.03])
    rated = np.hstack([rng.random((150, 50)) < density, rng.random((150, 6)) < 0.9])
    return np.where(rated, rng.integers(0, 11, rated.shape) / 2, np.nan)


def compute_eligible_pairs(matrix: np.ndarray, selected_ids: set[int]) -> list[tuple]:
    rated = ~np.isnan(matrix)
    values = np.nan_to_num(matrix)
    overlaps = rated @ rated.T.astype(int)
    norms = np.sqrt(values**2 @ rated.T)
    pairs = (
        pair
        for pair in np.argwhere(np.triu(overlaps, 1) >= 10).tolist()
        if selected_ids & {*pair}
    )
    return [
        (
            a,
            b,
            float(values[a] @ values[b] / (norms[a, b] * norms[b, a])),
            int(overlaps[a, b]),
        )
        for a, b in pairs
    ]


@pytest.mark.parametrize("every", [None, 4])
@pytest.mark.parametrize("tile_rows, tile_partners", [(1_000_000, 2_048), (40, 20)])
def test_all_results_match_dense_reference(
    spark, configure, every, tile_rows, tile_partners
):
    limits = {"history_ratings": 40, "short_history": 16, "block_users": 8}
    limits |= {"tile_rows": tile_rows, "tile_partners": tile_partners}
    configure({f"spark.tastemesh.{name}": value for name, value in limits.items()})
    matrix = make_skewed_matrix()
    selected_ids = set(range(0, len(matrix), every or 1))
    users = spark.range(0, len(matrix), every).toDF("user_id") if every else None
    comparison = Comparison.of(matrix_to_ratings_df(spark, matrix), users=users)
    pairs = compute_eligible_pairs(matrix, selected_ids)
    assert_same_rows(comparison.similarities(), pairs)

    counts, co_ratings, neighbours = run_concurrently(
        spark,
        lambda: collect_rows(comparison.overlap_counts()),
        lambda: collect_rows(comparison.co_ratings()),
        lambda: collect_rows(explode_neighbour_lists(comparison.neighbour_lists(K))),
    )
    histogram = np.unique([pair[3] for pair in pairs], return_counts=True)
    assert_same_rows(counts, np.transpose(histogram).tolist())
    pair_ratings = [
        (a, b, m, *matrix[[a, b], m].tolist()) for a, b, *_ in pairs for m in range(56)
    ]
    assert_same_rows(
        co_ratings, [row for row in pair_ratings if not np.isnan(row).any()]
    )
    reversed_pairs = [
        (b, a, similarity, n_shared) for a, b, similarity, n_shared in pairs
    ]
    edges = sorted((a, -round(s, 9), b, s, n) for a, b, s, n in pairs + reversed_pairs)
    top_k = {
        user: [edge[2:] for edge in edges if edge[0] == user][:K]
        for user in selected_ids
    }
    assert_same_rows(
        neighbours,
        [(u, rank, *edge) for u in top_k for rank, edge in enumerate(top_k[u], 1)],
    )


def test_bitmap_bound_never_underestimates_suffix_overlap(spark):
    rng = np.random.default_rng(3)
    movie_lists = [
        np.sort(rng.choice(70, rng.integers(1, 60), False)).tolist() for _ in range(12)
    ]
    histories = spark.createDataFrame(
        enumerate(movie_lists), "user_id long, movie_ids array<long>"
    )
    bitmaps = build_suffix_bitmaps(histories)
    joined = bitmaps.alias("a").join(bitmaps.alias("b"), "movie_id")
    bounds = collect_rows(
        joined.select(
            "a.user_id", "b.user_id", "movie_id", overlap_upper_bound("a", "b")
        )
    )
    for a, b, movie, bound in bounds:
        suffixes = [
            {other for other in movie_lists[user] if other > movie} for user in (a, b)
        ]
        assert len(suffixes[0] & suffixes[1]) <= bound <= min(map(len, suffixes))


@pytest.mark.parametrize("n_rated", [10, 20, 40])
def test_few_histories_are_shuffled_for_ineligible_pairs(spark, tile_sizes, n_rated):
    n_users = 4_000
    ratings, rated = generate_popular_movie_ratings(
        spark, n_users, 300, range(n_rated, n_rated + 1)
    )
    n_eligible = (np.triu(rated.astype(np.float32) @ rated.T, 1) >= 10).sum()
    assert (
        Comparison.of(ratings).similarities().count()
        == n_eligible
        < 0.05 * comb(n_users, 2)
    )
    assert tile_sizes["shipped"] <= n_eligible + 0.05 * n_users
    assert tile_sizes["pairs within"] <= n_users * Limits.block_users / 2
    if n_rated <= 20:
        assert tile_sizes["pairs"] < 0.01 * comb(n_users, 2)


@pytest.mark.parametrize("every", [1, 2])
def test_dense_clusters_use_postings_and_sparse_clusters_use_signatures(spark, every):
    rng, n_dense = np.random.default_rng(7), 400
    dense = rng.random((n_dense, 400)) < np.where(np.arange(400) < 36, 0.7, 0)
    sparse = rng.random((300, 400)) < np.where(np.arange(400) < 36, 0.25, 0.04)
    matrix = np.where(
        np.vstack([dense, sparse]), rng.integers(1, 6, (700, 400)), np.nan
    )
    users = spark.range(0, 700, every).toDF("user_id") if every > 1 else None
    histories = Comparison.of(matrix_to_ratings_df(spark, matrix)).histories
    cluster_id = F.expr(f"if(user_id < {n_dense}, 0, user_id div 50)")
    histories = histories.withColumn("circle", cluster_id)

    methods = HistoryBlocks(histories, users)._with_methods(10)
    methods = methods.filter(
        f"size(movie_ids) <= {Limits.short_history} AND user_id % {every} = 0"
    )
    assert all(row.signs == (row.user_id >= n_dense) for row in methods.collect())
    pairs = compute_eligible_pairs(matrix, set(range(0, 700, every)))
    assert any(a < n_dense <= b for a, b, *_ in pairs)
    assert_same_rows(Comparison(histories, users=users).similarities(), pairs)


def test_long_histories_below_min_overlap_are_not_shuffled(spark, tile_sizes):
    ratings, rated = generate_popular_movie_ratings(spark, 1_500, 6_000, range(60, 80))
    overlaps = np.triu(rated.astype(np.float32) @ rated.T, 1)
    assert overlaps.max() < 10 and np.count_nonzero(overlaps) > comb(1_500, 2) / 2
    assert Comparison.of(ratings).similarities().isEmpty()
    assert tile_sizes["shipped"] == 0


@pytest.mark.parametrize("appetite, counted", [(0.12, 1), (0.3, 0.02)])
def test_counting_stops_once_rater_reaches_min_overlap_with_any_member(
    monkeypatch, appetite, counted
):
    rated = np.random.default_rng(6).random((1_200, 200)) < appetite
    member_mask, rater_mask = rated[:200], rated[200:]
    movies, raters = (
        list(map(np.flatnonzero, mask)) for mask in (member_mask, rater_mask.T)
    )
    members = pa.record_batch(
        {"home": [7] * 200, "n_hits": [0] * 200, "movie_ids": movies}
    )
    hot_movie_counts = [0 * ids for ids in raters]
    posting_lists = pa.record_batch(
        {"movie_id": range(200), "user_id": raters, "n_hits": hot_movie_counts}
    )
    original_meetings, counts = postings._meetings, []

    def record_match_counts(*args):
        for matches in original_meetings(*args):
            counts.append(matches[-1].sum())
            yield matches

    monkeypatch.setattr(postings, "_meetings", record_match_counts)
    ((_, candidates),) = postings._count_posting_overlaps(members, posting_lists, 10)
    overlaps = member_mask.astype(int) @ rater_mask.T
    assert (
        candidates.tolist() == np.flatnonzero(overlaps.max(axis=0) >= 10).tolist() != []
    )
    assert sum(counts) < counted * overlaps.sum()


def test_low_overlap_heavy_user_pairs_skip_hot_movie_lookup(spark, configure):
    configure({"spark.tastemesh.history_ratings": 100})
    rng = np.random.default_rng(5)
    n_heavy_users = 30
    n_hot_movies = 3
    density = np.where(np.arange(400) < n_heavy_users, 0.1, 0.015)[:, None]
    regular_mask = rng.random((400, 2_000)) < density
    hot_mask = rng.random((400, n_hot_movies)) < 0.8
    matrix = np.where(
        np.hstack([regular_mask, hot_mask]),
        rng.integers(1, 11, (400, 2_003)) / 2,
        np.nan,
    )
    comparison = Comparison.of(matrix_to_ratings_df(spark, matrix))
    assert_same_rows(
        comparison.similarities(), compute_eligible_pairs(matrix, set(range(400)))
    )

    overlaps = np.triu(regular_mask.astype(np.float32) @ regular_mask.T, 1)[
        :n_heavy_users
    ]
    candidates = HeavyUserPairs(comparison.histories, 10).likely()
    assert (
        candidates.count()
        <= (overlaps >= 10 - n_hot_movies).sum()
        < 0.1 * np.count_nonzero(overlaps)
    )


def test_heavy_user_pairs_always_include_a_selected_user(spark, configure):
    configure({"spark.tastemesh.history_ratings": 40})
    matrix = make_skewed_matrix()
    lengths = np.count_nonzero(~np.isnan(matrix), axis=1)
    selected_ids = {int(np.argmax(lengths)), int(np.argmin(abs(lengths - 25)))}
    users = spark.createDataFrame(
        [(user,) for user in [*selected_ids, *selected_ids]], "user_id long"
    )
    heavy_pairs = HeavyUserPairs(
        Comparison.of(matrix_to_ratings_df(spark, matrix)).histories, 10, users
    )
    assert all(
        selected_ids & {*pair}
        for pair in collect_rows(heavy_pairs.meetings.select("user_a", "user_b"))
    )
    eligible = compute_eligible_pairs(matrix, selected_ids)
    expected = [(a, b, n) for a, b, _, n in eligible if max(lengths[[a, b]]) > 40]
    assert (
        sorted(
            (*sorted(user_ids), n) for *user_ids, n in collect_rows(heavy_pairs.sums())
        )
        == expected
    )


def test_each_pair_is_compared_once_for_both_neighbour_lists(
    spark, configure, tile_sizes
):
    configure({"spark.tastemesh.block_users": 50, "spark.tastemesh.tile_partners": 100})
    matrix = np.random.default_rng(4).integers(1, 6, (400, 40)).astype(float)
    matrix[::2, 12:] = np.nan
    neighbour_lists = Comparison.of(
        matrix_to_ratings_df(spark, matrix)
    ).neighbour_lists(400)
    assert explode_neighbour_lists(neighbour_lists).count() == 400 * 399
    assert tile_sizes["pairs"] + tile_sizes["pairs within"] == comb(400, 2)


def test_overlap_counts_do_not_read_rating_values(spark, configure):
    configure(
        {"spark.tastemesh.history_ratings": 40, "spark.tastemesh.short_history": 16}
    )
    comparison = Comparison.of(matrix_to_ratings_df(spark, make_skewed_matrix()))
    raise_on_read = F.array(F.raise_error("a rating was read").cast("double"))
    ids_only = replace(
        comparison,
        histories=comparison.histories.withColumn("rating_values", raise_on_read),
    )
    assert_same_rows(
        ids_only.overlap_counts(), comparison.similarities().groupBy("n_shared").count()
    )


def test_overlaps_are_counted_from_ids_alone(spark, configure):
    configure(
        {"spark.tastemesh.history_ratings": 40, "spark.tastemesh.short_history": 16}
    )
    matrix = make_skewed_matrix()
    rating_log = matrix_to_ratings_df(spark, matrix)
    invalid_ratings = rating_log.selectExpr("user_id", "-1 - movie_id", "double('nan')")
    pairs = checkpoint(
        get_rated_pairs(rating_log.union(rating_log).union(invalid_ratings))
    )
    overlaps = Counter(
        n_shared
        for *_, n_shared in compute_eligible_pairs(matrix, set(range(len(matrix))))
    )
    assert pairs.columns == ["user_id", "movie_id"]
    assert dict(collect_rows(count_overlaps(pairs))) == overlaps


@pytest.mark.parametrize("n_popular, grows", [(60, True), (13, False)])
def test_signatures_are_extended_only_to_reduce_comparisons(
    spark, monkeypatch, n_popular, grows
):
    monkeypatch.setattr(signatures, "TESTS_PER_SIGNATURE", 16)
    histories = Comparison.of(
        generate_popular_movie_ratings(spark, 1_000, n_popular, range(13, 14))[0]
    ).histories
    initial = build_suffix_bitmaps(histories).filter("after >= 9")
    initial = initial.withColumnRenamed("movie_id", "signature")

    def count_comparisons(*dfs) -> int:
        return sum(
            n * n
            for df in dfs
            for _, n in collect_rows(df.groupBy("signature").count())
        )

    extended, _ = signatures.build_signatures(initial, 9)
    assert (
        count_comparisons(*extended) < 0.5 * count_comparisons(initial)
        if grows
        else len(extended) == 1
    )
