"""The neighbour model avoids redundant computation and unnecessary shuffles."""

from datetime import UTC, datetime

import numpy as np
import pytest

from tastemesh.jobs import publishing
from tastemesh.operators.lists import explain_recommendations
from tastemesh.operators.neighbours import NeighbourModel
from tastemesh.operators.prolific_pairs import HeavyUserPairs
from tastemesh.operators.similarity import Comparison
from tastemesh.sources.tables import SCHEMAS
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.crowds import matrix_to_ratings_df


def make_skewed_matrix() -> np.ndarray:
    """Build ratings for users ranging from nearly inactive to heavy; NaN means unrated."""
    rng = np.random.default_rng(8)
    rated = rng.random((120, 50)) < np.resize(
        [0.03, 0.25, 0.3, 0.5, 0.6, 0.95], (120, 1)
    )
    return np.where(rated, rng.integers(1, 11, rated.shape) / 2, np.nan)


def compute_dense_predictions(matrix: np.ndarray) -> np.ndarray:
    rated = 1.0 - np.isnan(matrix)
    values = np.nan_to_num(matrix)
    means = values.sum(axis=1, keepdims=True) / np.maximum(
        rated.sum(axis=1, keepdims=True), 1
    )
    norms = np.sqrt(values**2 @ rated.T)
    eligible = (rated @ rated.T >= 10) & ~np.eye(len(matrix), dtype=bool)
    cosines = eligible * (values @ values.T) / np.maximum(norms * norms.T, 1e-300)
    return means + cosines @ (rated * (values - means)) / np.maximum(
        cosines @ rated, 1e-300
    )


def test_tiles_emit_only_votes_used_in_explanations(spark, monkeypatch):
    model = NeighbourModel.fit(
        matrix_to_ratings_df(spark, np.sign(make_skewed_matrix() - 2))
    )
    recommendations = model.recommend()
    emitted_votes = []
    original_votes = NeighbourModel.votes
    expected = collect_rows(
        explain_recommendations(model, recommendations, model.k).filter(
            "reason_no <= 3"
        )
    )

    def record_votes(*args):
        emitted_votes.append(original_votes(*args))
        return emitted_votes[-1]

    monkeypatch.setattr(NeighbourModel, "votes", record_votes)
    assert_same_rows(explain_recommendations(model, recommendations), expected)
    assert emitted_votes[0].count() == len(expected) > 0


def test_cross_cluster_ratings_do_not_split_clusters_across_blocks(spark, tile_sizes):
    # Twenty clusters of 60 users and 60 movies. Users also rate a few movies from other clusters.
    rng = np.random.default_rng(9)
    ids = np.arange(1_200)
    cluster_density = np.where(ids % 60, 0.5, 0.9)[:, None]
    rating_probability = np.where(
        ids[:, None] // 60 == ids // 60, cluster_density, 0.002
    )
    rated = rng.random(rating_probability.shape) < rating_probability
    matrix = np.where(rated, rng.integers(1, 11, rated.shape) / 2, np.nan)
    assert NeighbourModel.fit(
        matrix_to_ratings_df(spark, matrix)
    ).recommend().count() == 5 * len(matrix)
    assert sum(tile_sizes["histories"]) < 1.1 * rated.sum()


def test_users_with_only_heavy_neighbours_share_blocks(spark, configure):
    configure({"spark.tastemesh.history_ratings": 50})
    rng = np.random.default_rng(10)
    rated = rng.random((400, 100)).argsort(axis=1) < 10
    rated[0] = True
    matrix = np.where(rated, rng.integers(1, 11, rated.shape) / 2, np.nan)
    neighbour_lists = (
        NeighbourModel.fit(matrix_to_ratings_df(spark, matrix))
        .lists.filter("user_id > 0")
        .collect()
    )
    assert [row.neighbour_ids for row in neighbour_lists] == [[0]] * 399
    assert len({row.block for row in neighbour_lists}) < 50


def test_broadcasting_few_heavy_users_avoids_ratings_shuffle(spark, configure):
    configure(
        {
            "spark.tastemesh.history_ratings": 40,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    histories = Comparison.of(
        matrix_to_ratings_df(spark, make_skewed_matrix())
    ).histories
    broadcast_pairs = HeavyUserPairs(histories, 10)
    plan = broadcast_pairs.meetings._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(movie_id" not in plan
    configure({"spark.tastemesh.broadcast_keys": 1})
    assert_same_rows(
        broadcast_pairs.co_ratings(), HeavyUserPairs(histories, 10).co_ratings()
    )


def test_refresh_materializes_histories_once(spark, tmp_path, monkeypatch):
    publishing.publish_similarities(
        matrix_to_ratings_df(spark, np.full((3, 10), 4.0)), str(tmp_path)
    )
    plans = []

    def record_plan(histories, *args):
        plans.append(histories._jdf.queryExecution().optimizedPlan().toString())
        return Comparison(histories, *args)

    monkeypatch.setattr(publishing, "Comparison", record_plan)
    delete_event = 1, 0, 0, None, True, datetime(2025, 1, 1, tzinfo=UTC)
    changes = spark.createDataFrame([delete_event], SCHEMAS["rating_changes"])
    refreshed = publishing.refresh_similarities(changes, str(tmp_path))
    assert_same_rows(refreshed, [(1, 2, 1.0, 10, 1.0)])
    assert len(plans) == 1 and "Join" not in plans[0]
