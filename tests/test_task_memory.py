"""A task's working memory, excluding its input and output, stays bounded as the data grows."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tastemesh.functions import arrays, cells, overlaps
from tastemesh.functions.letters import USERS, Cell, Message, StackedModels
from tastemesh.operators.als import fit_als
from tastemesh.operators.factors import random_vectors, solve_factors
from tastemesh.operators.losses import AllCells
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.crowds import matrix_to_ratings_df


def measure_peak_memory(func):
    """Call ``func`` and return its result and peak traced memory in bytes."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_search_scores_users_in_chunks():
    x, y = np.split(np.random.default_rng(0).normal(size=(130_040, 15)), [130_000])
    rated_indices = np.arange(len(x)), np.arange(len(x)) % len(y)
    search, peak = measure_peak_memory(
        lambda: cells.tune_search_for_recall(x, y, rated_indices, 5)
    )
    sort_keys = np.rint(x @ y.T * 1e9)
    sort_keys[rated_indices] = -np.inf
    assert np.array_equal(
        search.columns, np.argsort(-sort_keys, axis=1, kind="stable")[:, :5]
    )
    assert peak < 2.5 * x.nbytes


def test_training_cell_does_not_materialize_a_vector_per_rating():
    rng = np.random.default_rng(1)
    ids = (np.arange(2_000), np.arange(200))
    matrix = rng.integers(1, 11, (2_000, 200)) / 2
    fixed_factors = rng.random((200, 30))
    indices = np.indices(matrix.shape).reshape(2, -1)
    cell = Cell(0, matrix.ravel(), ids, [0 * side for side in ids], indices)
    models = StackedModels([AllCells(5), AllCells(25)], matrix.shape)
    (sums,), peak = measure_peak_memory(
        lambda: list(models.add_up(cell, [Message(0, 0, ids[1], fixed_factors)], USERS))
    )
    assert np.allclose(sums.rows, matrix @ fixed_factors, rtol=1e-12, atol=0)
    assert peak < 2 * matrix.nbytes


def test_user_factors_plan_has_a_single_arrow_udf(spark):
    matrix = np.random.default_rng(2).integers(1, 11, (30, 8)) / 2
    users = fit_als(matrix_to_ratings_df(spark, matrix), AllCells(2), 1).users()
    assert users._jdf.queryExecution().executedPlan().toString().count("InArrow") == 1
    assert sorted(row.user_id for row in users.collect()) == list(range(30))


def test_neighbour_lists_are_sorted_in_chunks():
    similarities = np.random.default_rng(3).integers(0, 100, (6_000, 300)) / 100
    ids = np.indices(similarities.shape)[1]
    users = np.arange(len(similarities))
    matrices = {
        "neighbour_ids": ids,
        "similarities": similarities,
        "overlaps": ids + 10,
    }
    list_columns = {
        name: arrays.to_vectors(values) for name, values in matrices.items()
    }
    batch = pa.record_batch({"block": users, "user_id": users, **list_columns})
    truncated, peak = measure_peak_memory(
        lambda: pa.Table.from_batches(overlaps.truncate_neighbour_lists([batch], 7))
    )
    expected = np.argsort(-similarities, axis=1, kind="stable")[:, :7]
    assert np.array_equal(truncated["user_id"], users)
    assert np.array_equal(arrays.to_matrix(truncated["neighbour_ids"]), expected)
    assert peak < batch.nbytes / 3


def test_refit_spreads_hot_movie_ratings_across_partitions(
    spark, configure, monkeypatch
):
    configure(
        {"spark.tastemesh.tile_rows": 1_000, "spark.tastemesh.broadcast_keys": 10}
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    matrix = np.where(
        np.random.default_rng(4).random((8_000, 400)) < 0.002, 2.0, np.nan
    )
    matrix[:, 0] = 4.5
    ratings = matrix_to_ratings_df(spark, matrix)
    movies = random_vectors(spark.range(400).toDF("movie_id"), 2)
    aggregation_inputs = []
    original_group_by = type(ratings).groupBy

    def record_group_by(df, *keys):
        aggregation_inputs.extend(
            [df] if {"rating", "features"} <= set(df.columns) else []
        )
        return original_group_by(df, *keys)

    monkeypatch.setattr(type(ratings), "groupBy", record_group_by)
    y = np.array([features for _, features in sorted(collect_rows(movies))])
    x = np.nan_to_num(matrix) @ y @ np.linalg.inv(y.T @ y + 0.001 * len(y) * np.eye(2))
    assert_same_rows(solve_factors(ratings, movies, AllCells(2)), enumerate(x.tolist()))
    partition_ids = aggregation_inputs[0].select(F.spark_partition_id()).toArrow()[0]
    assert np.bincount(partition_ids).max() < 2_000
