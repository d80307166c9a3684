"""Tests that waves preserve neighbour lists and stop candidates scaling with the pair count."""

from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastemesh.operators import similarity, tiles, waves
from tastemesh.operators.similarity import Comparison, explode_neighbour_lists
from tastemesh.sources.workspace import checkpoint_with
from tests.support.compare import collect_rows
from tests.support.crowds import matrix_to_ratings_df
from tests.support.outages import run_with_stage_retry

K = 8


def make_high_overlap_matrix(n_users: int, rating_values: list[float]) -> np.ndarray:
    """Build a ratings matrix in which nearly all user pairs share at least ten movies.

    The first three users rate every movie. Missing ratings are NaN.
    """
    rng = np.random.default_rng(n_users)
    rated = (
        rng.random((n_users, 60)) < np.where(np.arange(n_users) < 3, 1, 0.55)[:, None]
    )
    return np.where(rated, rng.choice(rating_values, rated.shape), np.nan)


def brute_force_neighbours(matrix: np.ndarray, user_step: int = 1) -> list[tuple]:
    rated = 1.0 - np.isnan(matrix)
    ratings = np.nan_to_num(matrix)
    norms = np.sqrt(ratings**2 @ rated.T)
    scores = np.rint(ratings @ ratings.T / np.maximum(norms * norms.T, 1e-300) * 1e9)
    eligible = (rated @ rated.T >= 10) & ~np.eye(len(matrix), dtype=bool)
    top_k_ids = np.argsort(np.where(eligible, -scores, np.inf), axis=1, kind="stable")[
        :, :K
    ]
    return [
        (user_id, rank, neighbour_id)
        for user_id in range(0, len(matrix), user_step)
        for rank, neighbour_id in enumerate(top_k_ids[user_id].tolist(), 1)
        if eligible[user_id, neighbour_id]
    ]


def nearest(comparison: Comparison) -> list[tuple]:
    neighbours_df = explode_neighbour_lists(comparison.neighbour_lists(K))
    return sorted(collect_rows(neighbours_df.select("user_id", "rank", "neighbour_id")))


@pytest.fixture
def offered(monkeypatch):
    """Record the number of candidate neighbours the tiles emit in each wave."""
    candidate_counts = []

    def map_tiles_spy(kernel, schema, **inputs):
        candidates_df = tiles.map_tiles(kernel, schema, **inputs)
        candidates_df, count = checkpoint_with(
            candidates_df, "coalesce(sum(size(neighbour_ids)), 0)"
        )
        candidate_counts.append(count)
        return candidates_df

    monkeypatch.setattr(similarity, "map_tiles", map_tiles_spy)
    return candidate_counts


@pytest.mark.parametrize("n_offers, shares", [(0, [16]), (7.9, [16]), (32, [1, 3, 12])])
def test_each_row_is_assigned_to_exactly_one_wave(spark, n_offers, shares):
    ids_df = spark.range(16_000)
    predicates = waves.build_wave_predicates(tiles.uniform_hash_sql("id"), n_offers)
    ids_by_wave = [
        ids_df.filter(pred).agg(F.collect_list("id")).first()[0] for pred in predicates
    ]
    assert sorted(row_id for ids in ids_by_wave for row_id in ids) == list(
        range(16_000)
    )
    assert [round(len(ids) / 1_000) for ids in ids_by_wave] == shares


@pytest.mark.parametrize(
    "values, every", [([3.0], 1), ([-2.0, 0.0, 0.5, 4.0], 1), ([1.0, 2.0], 2)]
)
def test_ranking_matches_brute_force_with_ties_and_skew(
    spark, configure, offered, values, every
):
    limits = {
        "block_users": 8,
        "tile_partners": 150,
        "history_ratings": 50,
        "tile_rows": 300,
    }
    matrix = make_high_overlap_matrix(300, values)
    users_df = spark.range(0, len(matrix), every).toDF("user_id") if every > 1 else None
    configure({f"spark.tastemesh.{name}": value for name, value in limits.items()})
    comparison = Comparison.of(matrix_to_ratings_df(spark, matrix), users=users_df)
    assert nearest(comparison) == brute_force_neighbours(matrix, every)
    assert len(offered) > 1


def test_candidate_count_scales_with_users_not_pairs(spark, configure, offered):
    configure({"spark.tastemesh.block_users": K})
    matrix = make_high_overlap_matrix(1_600, np.arange(1, 11) / 2)
    assert nearest(
        Comparison.of(matrix_to_ratings_df(spark, matrix))
    ) == brute_force_neighbours(matrix)
    assert max(offered) < waves.FIRST_WAVE_SIZE * waves.WAVE_GROWTH_FACTOR * K * len(
        matrix
    )
    assert sum(offered) < 0.1 * 2 * comb(len(matrix), 2)


def test_stage_retries_between_waves_preserve_neighbour_lists(spark, configure):
    configure({"spark.tastemesh.block_users": K})
    matrix = make_high_overlap_matrix(200, [1.0, 2.5, 5.0])
    comparison = Comparison.of(matrix_to_ratings_df(spark, matrix))
    assert run_with_stage_retry(
        spark, lambda: nearest(comparison)
    ) == brute_force_neighbours(matrix)
