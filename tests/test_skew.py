"""Skewed movie, user and pair keys do not cause oversized tasks or quadratic work."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastemesh.functions import arrays, cells
from tastemesh.functions.letters import MOVIES, Cell
from tastemesh.operators import signatures, similarity
from tastemesh.operators.als import fit_als
from tastemesh.operators.factors import random_vectors
from tastemesh.operators.keyed import broadcast_if_small, lookup_join, top_per_key
from tastemesh.operators.losses import AllCells
from tastemesh.operators.neighbours import NeighbourModel
from tastemesh.operators.prolific_pairs import HeavyUserPairs
from tastemesh.operators.rating_blocks import RatingBlocks
from tastemesh.operators.ratings import PAIR_KEY
from tastemesh.operators.retrieval import top_movies
from tastemesh.plans import inputs, profiling
from tastemesh.sources.workspace import checkpoint
from tests.conftest import get_dataset_dir
from tests.support.crowds import generate_popular_movie_ratings

N_USERS = 6_000
USER_GROUP_SIZE = 20
N_POPULAR_MOVIES = 9


@pytest.fixture(scope="module")
def ratings(spark):
    """Small user groups with their own movies, hot movies rated by all, and one user rating everything."""
    users = spark.range(N_USERS).toDF("user_id")
    movie_offsets = users.selectExpr(
        "user_id", f"explode(sequence(-{N_POPULAR_MOVIES}, 11)) AS no"
    )
    movie_id_expr = (
        f"if(no < 0, no, user_id div {USER_GROUP_SIZE} * 100 + no) AS movie_id"
    )
    pairs = movie_offsets.selectExpr("user_id", movie_id_expr)
    pairs = pairs.union(pairs.selectExpr("-1L", "movie_id").distinct())
    return checkpoint(
        pairs.selectExpr("*", "1D + pmod(hash(user_id, movie_id), 5) AS rating")
    )


def get_executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_movies_count_in_overlaps_without_generating_candidates(
    ratings, tile_sizes
):
    pairs = similarity.Comparison.of(ratings).similarities()
    overlap_counts = pairs.groupBy("n_shared").count()
    assert overlap_counts.collect() == [
        (N_POPULAR_MOVIES + 12, N_USERS * (USER_GROUP_SIZE - 1) // 2 + N_USERS)
    ]
    assert sum(tile_sizes["partners"]) <= ratings.count()
    assert not any(
        name in get_executed_plan(overlap_counts)
        for name in ("Cartesian", "NestedLoop")
    )


def test_hot_movies_do_not_generate_heavy_user_pairs(spark, configure):
    configure({"spark.tastemesh.history_ratings": 20})
    movie_offsets = spark.range(200).selectExpr(
        "id AS user_id", f"explode(sequence(-{N_POPULAR_MOVIES}, 50)) AS no"
    )
    # Apart from the hot movies, each user shares one movie with one other user.
    movie_id_expr = "CASE WHEN no < 0 THEN no WHEN no = 0 THEN user_id div 2 ELSE no * 1000 + user_id END"
    ratings = checkpoint(
        movie_offsets.selectExpr(
            "user_id", f"{movie_id_expr} AS movie_id", "3D AS rating"
        )
    )
    heavy_pairs = HeavyUserPairs(
        similarity.Comparison.of(ratings).histories, N_POPULAR_MOVIES + 1
    )
    assert heavy_pairs.meetings.count() == 100
    pairs = sorted(
        heavy_pairs.co_ratings().groupBy("user_a", "user_b").count().collect()
    )
    assert pairs == [
        (user, user + 1, N_POPULAR_MOVIES + 1) for user in range(0, 200, 2)
    ]


def test_short_histories_of_popular_movies_avoid_all_pairs_comparison(
    spark, tile_sizes
):
    comparison_counts = []
    for n_users in (4_000, 16_000):
        ratings, _ = generate_popular_movie_ratings(spark, n_users, 100, range(10, 11))
        assert similarity.Comparison.of(ratings).similarities().isEmpty()
        comparison_counts.append(tile_sizes["pairs"])
    assert (
        comparison_counts[1] <= 4 * comparison_counts[0]
        and comparison_counts[1] < 100 * 16_000
    )


@pytest.mark.parametrize("miss_rate, found", [(0, 1), (0.05, 0.95)])
def test_signatures_meet_recall_target(spark, monkeypatch, miss_rate, found):
    monkeypatch.setattr(signatures, "TESTS_PER_SIGNATURE", 4)
    ratings, rated = generate_popular_movie_ratings(spark, 900, 24, range(10, 14))
    overlaps = np.triu(rated.astype(int) @ rated.T, 1)
    expected = {(a, b, overlaps[a, b]) for a, b in np.argwhere(overlaps >= 10)}
    comparison = replace(similarity.Comparison.of(ratings), miss_rate=miss_rate)
    pairs = set(map(tuple, comparison.similarities().drop("similarity").collect()))
    assert pairs <= expected and len(pairs) >= found * len(expected) > 100


def test_heavy_neighbour_and_hot_requester_are_split(
    spark, ratings, configure, tile_sizes
):
    configure(
        {"spark.tastemesh.history_ratings": 500, "spark.tastemesh.tile_rows": 1_000}
    )
    model = NeighbourModel.fit(ratings, users=spark.range(3).toDF("user_id"))
    assert model.histories.agg(F.max(F.size("movie_ids"))).first()[0] < 600
    requests = spark.range(30_000).selectExpr(
        "0L AS user_id", "if(id % 3 = 0, 5, id) AS movie_id"
    )
    assert model.predict(requests).filter("n_raters > 0").count() > 10_000
    assert max(tile_sizes["histories"] + tile_sizes["marked"]) < 1_200


def test_full_history_of_heavy_neighbour_is_not_replicated_to_every_block(
    ratings, tile_sizes
):
    model = NeighbourModel.fit(ratings)
    recommendations = model.recommend(unseen=True)
    assert sum(tile_sizes["histories"]) < 1.5 * ratings.count()
    assert (
        recommendations.filter("user_id >= 0 AND score > 4.99 AND support = 1").count()
        == 5 * N_USERS
    )
    model.predict(ratings)
    assert sum(tile_sizes["histories"]) < 1.5 * ratings.count()


def test_multi_tile_search_uses_only_equi_joins(ratings):
    users, movies = (
        random_vectors(ratings.select(key).distinct(), 2) for key in PAIR_KEY
    )
    plan = get_executed_plan(top_movies(users, movies, ratings))
    assert not any(name in plan for name in ("Cartesian", "NestedLoop"))


def test_exact_search_prunes_most_pairs_as_users_and_movies_grow(spark, medium_dir):
    costs = []
    for data_dir in (medium_dir, get_dataset_dir("sf0.1")):
        rated = inputs.load_latest_ratings(spark, data_dir)
        model = fit_als(rated)
        factor_tables = [
            df.toArrow().sort_by(df.columns[0])
            for df in (model.users(), model.movies())
        ]
        rated = rated.toArrow()
        rated_indices = [
            np.searchsorted(table[key], rated[key])
            for table, key in zip(factor_tables, PAIR_KEY)
        ]
        x, y = (arrays.to_matrix(table["features"]) for table in factor_tables)
        search = cells.TopNSearch(x, y, rated_indices, 5)
        costs.append(search.n_scores + search.n_bounds)
    assert costs[1] < 20 * costs[0] and costs[1] < 0.03 * len(x) * len(y)


def test_training_shuffles_only_referenced_movies_and_splits_heavy_user(
    spark, ratings, configure
):
    configure({"spark.tastemesh.tile_rows": 3_000})
    blocks = RatingBlocks(ratings, lambda ids: random_vectors(ids, 2), [AllCells(2)])
    cell_sizes = [len(Cell.load(*row).ratings) for row in blocks.cells.collect()]
    assert max(cell_sizes) < 1.5 * 3_000
    cell_messages = next(blocks.sweeps()).letters[MOVIES]().filter("to >= 0")
    n_vectors_sent = cell_messages.agg(F.sum(F.length("rows"))).first()[0] / (2 * 8)
    assert (
        n_vectors_sent
        < 0.5 * len(cell_sizes) * ratings.select("movie_id").distinct().count()
    )


def test_lookup_join_against_aggregate_splits_skewed_partition(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20KB",
        }
    )
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    assert "skew=true" in get_executed_plan(
        lookup_join(df, df.groupBy("key").count(), "key")
    )


def test_top_per_key_applies_partial_limit_before_shuffle(ratings):
    assert "Partial" in get_executed_plan(
        top_per_key(ratings, ["movie_id"], "rating", "user_id", 5)
    )


@pytest.mark.parametrize("n_keys, broadcasts", [(10, True), (11, False)])
def test_broadcast_respects_size_threshold(spark, configure, n_keys, broadcasts):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.tastemesh.broadcast_keys": 10,
        }
    )
    joined = lookup_join(
        spark.range(100), broadcast_if_small(spark.range(n_keys)), "id"
    )
    assert ("BroadcastHashJoin" in get_executed_plan(joined)) == broadcasts


def test_scans_use_column_pruning_and_predicate_pushdown(spark, built_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": 1_000})
    plan = get_executed_plan(profiling.user_means(spark, built_dir))
    assert "received_at" not in plan
    assert "IsNotNull(user_id)" in plan and "partial_max" in plan


@pytest.mark.parametrize("scale", [0, 1e-12])
def test_tied_scores_do_not_trigger_full_catalogue_scan(scale):
    x, y = np.split(np.random.default_rng(0).normal(size=(20_010, 15)), [10])
    search = cells.TopNSearch(x * scale, y, (np.arange(10), np.full(10, 2)), 5)
    assert search.columns.tolist() == [[0, 1, 3, 4, 5]] * 10
    assert search.n_scores < 0.1 * len(x) * len(y)
