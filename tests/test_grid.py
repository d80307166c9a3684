"""Tests for grid-partitioned ALS: same model for any shape, no rating shuffles, few messages."""

import tracemalloc
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastemesh.functions.letters import (
    GRAMS,
    MOVIES,
    USERS,
    Cell,
    Message,
    StackedModels,
    stream_messages,
)
from tastemesh.operators import rating_blocks, reduction
from tastemesh.operators.als import fit_als
from tastemesh.operators.factors import random_vectors
from tastemesh.operators.grid import Grid
from tastemesh.operators.losses import AllCells, RatedCellsLoss
from tastemesh.operators.rating_blocks import RatingBlocks
from tastemesh.plans import inputs
from tastemesh.sources.buckets import write_bucketed, generate_balanced_bucket_keys
from tastemesh.sources.workspace import checkpoint, checkpoint_with
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.dense import Matrix, read_cells


@pytest.fixture
def settled(monkeypatch):
    """Capture each message DataFrame checkpointed during training, with its lineage intact."""
    message_dfs = []

    def record_checkpoint(df, *aggregates):
        message_dfs.extend([df] if "sender" in df.columns else [])
        return checkpoint_with(df, *aggregates)

    monkeypatch.setattr(rating_blocks, "checkpoint_with", record_checkpoint)
    return message_dfs


def force_shape(monkeypatch, shape: tuple[int, int]) -> None:
    monkeypatch.setattr(Grid, "cheapest", lambda _, *sizes: Grid(shape, *sizes))


def make_random_ratings(spark, n_ratings: int):
    """Generate about 10 ratings per user and 40 per movie, so both dimensions grow with the data."""
    movie_expr = f"pmod(hash(id), {n_ratings // 40}) + 0L AS movie_id"
    pairs = (
        spark.range(n_ratings).selectExpr("id div 10 AS user_id", movie_expr).distinct()
    )
    return checkpoint(pairs.withColumn("rating", F.lit(3.0)))


def build_rating_blocks(ratings) -> RatingBlocks:
    return RatingBlocks(ratings, lambda ids: random_vectors(ids, 2), [AllCells(2)])


@pytest.mark.parametrize(
    "shape, sum_bytes", [((3, 4), 400), ((5, 1), 2_000), ((1, 2), 10**6)]
)
def test_every_grid_shape_matches_dense_reference(
    spark, built_dir, configure, monkeypatch, shape, sum_bytes
):
    ratings = inputs.load_latest_ratings(spark, built_dir)
    matrix = Matrix.of(read_cells(built_dir))
    baseline = fit_als(ratings, RatedCellsLoss(2), 1)
    configure({"spark.tastemesh.task_sum_bytes": sum_bytes})
    force_shape(monkeypatch, shape)
    for module in (rating_blocks, reduction):
        monkeypatch.setattr(module, "FAN_IN", 3)
    fit, (x, y) = fit_als(ratings, AllCells(3), 2), matrix.fit(2, rank=3)
    assert_same_rows(fit.users(), zip(matrix.users, x.tolist()))
    assert_same_rows(fit.movies(), zip(matrix.movies, y.tolist()))
    assert fit.error.rmse == pytest.approx(matrix.rmse(x, y))
    assert_same_rows(fit_als(ratings, RatedCellsLoss(2), 1).movies(), baseline.movies())


def test_message_count_is_subquadratic_in_block_count(spark, configure, settled):
    configure(
        {"spark.tastemesh.tile_rows": 500, "spark.tastemesh.task_sum_bytes": 2_000 * 16}
    )
    n_messages = {}
    for n_blocks in (8, 64):
        iterations = (
            blocks := build_rating_blocks(make_random_ratings(spark, n_blocks * 500))
        ).sweeps()
        settled.clear()
        next(iterations)
        # Each partial-sum message gets one reply, so replies are half of an iteration's messages.
        reply_dfs = settled[-1:] if blocks.grid.users_in_place else settled[-2:]
        replies = [row for df in reply_dfs for row in df.filter("to >= 0").collect()]
        assert all(row.ids and not row.share for row in replies)
        assert (
            blocks.grid.n_cells == n_blocks
            and 2 * len(replies) <= blocks.grid.n_letters
        )
        n_messages[n_blocks] = 2 * len(replies)
    assert n_messages[8] == 2 * 8 and n_messages[64] <= 6 * 64


def test_grid_planning_scales_to_100_billion_ratings():
    sizes = (10**10, 2 * 10**9), (10**4, 10**10), 10**6, 2 * 10**6, 4_000
    grid = Grid.cheapest(10**5, *sizes)
    assert (
        grid.n_letters < 1_000 * grid.n_cells and grid.n_rows > 1_000 * grid.n_letters
    )
    narrow = Grid.cheapest(10**5, (3 * 10**9, 400), (400, 10**9), *sizes[2:])
    assert (
        narrow.users_in_place
        and narrow.n_rows < 10**8
        and narrow.n_solvers(MOVIES) < 30
    )


def test_uses_all_cores_even_when_catalogue_fits_one_solver():
    grid = Grid.cheapest(8, (400_000, 200_000), (20, 80), 10**6, 2 * 10**6, 8)
    assert grid.n_solvers(MOVIES) == 8


@pytest.mark.parametrize("shape", [(4, 1), (2, 2)])
def test_iteration_shuffles_messages_but_not_ratings(
    spark, monkeypatch, settled, shape
):
    force_shape(monkeypatch, shape)
    list(islice(build_rating_blocks(make_random_ratings(spark, 2_000)).sweeps(), 2))
    for messages in settled[1:]:
        plan = messages._jdf.queryExecution().executedPlan().toString()
        shuffles = [line for line in plan.splitlines() if "Exchange" in line]
        assert "Bucketed: true" in plan
        assert len(shuffles) == 2 and not any("address" in line for line in shuffles)
        assert messages.filter(f"to = {GRAMS}").count() == shape[1]
    assert not spark.catalog.listTables()


def test_hot_movie_and_user_keys_do_not_skew_cells(spark, configure, monkeypatch):
    configure({"spark.tastemesh.tile_rows": 1_000})
    force_shape(monkeypatch, (6, 6))
    skewed = spark.range(1, 12_000).selectExpr("stack(2, -1L, id, 3D, id, -1L, 3D)")
    blocks = build_rating_blocks(
        checkpoint(make_random_ratings(spark, 12_000).union(skewed))
    )
    cells = [Cell.load(*row) for row in collect_rows(blocks.cells)]
    assert len(cells) == 36 and max(len(cell.ratings) for cell in cells) < 1_500
    assert all(-1 in cell.ids[USERS] and -1 in cell.ids[MOVIES] for cell in cells)


@pytest.mark.parametrize("most_buckets, per_bucket", [(100, 1), (4, 3)])
def test_keys_are_evenly_distributed_across_buckets(
    spark, configure, most_buckets, per_bucket
):
    configure({"spark.sql.sources.bucketing.maxBuckets": most_buckets})
    keys = spark.createDataFrame(
        generate_balanced_bucket_keys(spark, 12)[:, None].tolist(), "key int"
    )
    table = write_bucketed(keys, "key", 12).groupBy("key").count()
    partition_sizes = (
        table.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert {size for _, size in collect_rows(partition_sizes)} == {per_bucket}


def test_multilevel_tree_sum_includes_all_partial_sums(spark, monkeypatch):
    monkeypatch.setattr(reduction, "FAN_IN", 3)
    partial_sums = spark.range(0, 50, 2).selectExpr(
        "id AS place", "array(double(id), 1D) AS share"
    )
    assert np.array_equal(reduction.tree_sum(partial_sums, 50), [600, 25])
    assert reduction.tree_sum(partial_sums.limit(0), 50) == 0


@pytest.mark.parametrize("with_prolific_user", [False, True])
def test_movie_factors_are_sent_only_to_their_community_cells(
    spark, configure, with_prolific_user
):
    # 400 communities, each with its own 20 users and 12 movies, plus one movie rated by every user.
    sampled = spark.range(8_000).selectExpr(
        "id AS user_id", "explode(sequence(-1, 11)) AS no"
    )
    sampled = sampled.filter("no < 0 OR pmod(hash(user_id, no), 4) > 0")
    pairs = sampled.selectExpr(
        "user_id", "if(no < 0, no, user_id div 20 * 12 + no) AS movie_id"
    )
    if with_prolific_user:
        pairs = pairs.union(spark.range(4_800).selectExpr("-1L", "id"))
    ratings = checkpoint(
        pairs.selectExpr("*", "1D + pmod(hash(user_id, movie_id), 5) AS rating")
    )
    expected = fit_als(ratings, RatedCellsLoss(2), 2)

    configure({"spark.tastemesh.tile_rows": 4_000})
    blocks = RatingBlocks(
        ratings, lambda ids: random_vectors(ids, 2), [RatedCellsLoss(2)]
    )
    _, iteration = islice(blocks.sweeps(), 2)
    n_sent = (
        iteration.letters[MOVIES]()
        .filter("to >= 0")
        .agg(F.sum(F.length("ids")))
        .first()[0]
        / 8
    )
    assert n_sent < 3 * 4_800 and blocks.grid.users_in_place != with_prolific_user
    assert (
        max(len(Cell.load(*row).ratings) for row in collect_rows(blocks.cells))
        < 2 * 4_000
    )
    assert_same_rows(iteration.vectors(USERS, slice(0, 2)), expected.users())
    assert_same_rows(iteration.vectors(MOVIES, slice(0, 2)), expected.movies())


def test_solver_does_not_buffer_all_replies():
    models = StackedModels([AllCells()], (10, 5_000))
    ids = np.arange(5_000)
    received = [Message(0, cell, ids, np.ones((len(ids), 15))) for cell in range(100)]
    tracemalloc.start()
    n_sent = sum(
        map(len, stream_messages(models.solve(received, MOVIES, models.no_grams)))
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        n_sent == 102
        and peak_bytes < sum(message.rows.nbytes for message in received) / 2
    )
