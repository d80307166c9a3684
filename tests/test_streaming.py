"""Streaming results are unaffected by micro-batch boundaries, failures and restarts."""

import os
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from tastemesh.operators.factors import union_factors
from tastemesh.operators.neighbours import NeighbourModel
from tastemesh.operators.ratings import filter_valid_changes
from tastemesh.plans import inputs, streams, streams_sql
from tastemesh.sources.keyed_table import KeyedTable
from tastemesh.sources.tables import read_table, read_table_stream
from tastemesh.streaming import factors, ratings, serving
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    run_sql,
)
from tests.support.dense import Matrix, read_cells, read_vectors, solve
from tests.support.tables import START, make_edge_case_tables, write_table

N_INPUT_BATCHES = 3


class StreamFileFeeder:
    """Writes the edge-case tables as several streaming input files, in random row order."""

    def __init__(self, spark, base_dir: Path, *table_names: str):
        self.spark = spark
        self.folder = base_dir
        self.output = str(base_dir / "output")
        self.rows = {name: make_edge_case_tables()[name] for name in table_names}
        for rows in self.rows.values():
            random.Random(5).shuffle(rows)

    def deliver(self, batch_id: int) -> None:
        for name, rows in self.rows.items():
            path = self.folder / f"{name}.parquet" / f"{batch_id}.parquet"
            start, end = (
                part * len(rows) // N_INPUT_BATCHES for part in (batch_id, batch_id + 1)
            )
            write_table(path, name, rows[start:end])
            os.utime(path, (1e9 + batch_id, 1e9 + batch_id))

    def streams(self) -> list:
        return [
            read_table_stream(self.spark, str(self.folder), name, 1)
            for name in self.rows
        ]

    def run_with_stops(self, job, monkeypatch, n_writes: int):
        """Run all batches, failing the second before and after each of its ``n_writes`` upserts."""
        self.deliver(0)
        job(*self.streams(), self.output)
        self.deliver(1)
        for fail_after in range(n_writes + 1):
            expect_failure = pytest.raises(
                StreamingQueryException, match="stopped for the test"
            )
            with monkeypatch.context() as patch, expect_failure:
                patch.setattr(KeyedTable, "upsert", _make_failing_writer(fail_after))
                job(*self.streams(), self.output)
        self.deliver(2)
        return job(*self.streams(), self.output)

    def run_with_replays(self, job):
        """Run all batches, deleting each checkpoint commit to simulate a crash and force a replay."""
        for batch_id in range(N_INPUT_BATCHES):
            self.deliver(batch_id)
            job(*self.streams(), self.output)
            for commit_file in Path(self.output).glob(
                f"progress/*/commits/*{batch_id}*"
            ):
                commit_file.unlink()
        return job(*self.streams(), self.output)


def _make_failing_writer(fail_after: int):
    original_upsert, calls = KeyedTable.upsert, []

    def failing_upsert(*args, **kwargs):
        if fail_after:
            calls.append(original_upsert(*args, **kwargs))
        if len(calls) == fail_after:
            raise RuntimeError("stopped for the test")

    return failing_upsert


def test_lines_are_ingested_exactly_once(spark, built_dir, tmp_path):
    feeder = StreamFileFeeder(spark, tmp_path, "rating_lines")
    accepted, rejected = feeder.run_with_replays(ratings.ingest_lines)
    lines = collect_rows(run_sql(built_dir, streams_sql.INGESTED_LINES))
    raw_lines = dict(feeder.rows["rating_lines"])
    assert_same_rows(
        accepted,
        [(line_no, *fields) for line_no, is_valid, *fields in lines if is_valid],
    )
    assert_same_rows(
        rejected,
        [
            (line_no, raw_lines[line_no])
            for line_no, is_valid, *_ in lines
            if not is_valid
        ],
    )


def test_current_ratings(spark, built_dir, tmp_path, monkeypatch):
    feeder = StreamFileFeeder(spark, tmp_path, "ratings")
    table = feeder.run_with_stops(ratings.track_current_ratings, monkeypatch, 1)
    assert_matches_sql(table, built_dir, streams_sql.CURRENT_RATINGS)


def test_daily_ratings_include_out_of_order_rows(
    spark, built_dir, tmp_path, monkeypatch
):
    feeder = StreamFileFeeder(spark, tmp_path, "ratings")
    table = feeder.run_with_stops(ratings.count_daily_ratings, monkeypatch, 1)
    assert_matches_sql(table, built_dir, streams_sql.DAILY_MOVIE_RATINGS)


def test_batch_recounts_only_affected_days_and_movies(spark, tmp_path, monkeypatch):
    feeder = StreamFileFeeder(spark, tmp_path, "ratings")
    original_upsert = KeyedTable.upsert
    batches = []

    def record_upsert(table, df, batch_no):
        batches.append(sorted(collect_rows(df.select("movie_id", "n_ratings"))))
        original_upsert(table, df, batch_no)

    monkeypatch.setattr(KeyedTable, "upsert", record_upsert)
    rating_rows = (
        (1, 1, 0.0),
        (1, 2, 3.0),
        (1, 1, -0.0),
        (2, 2, 4.0),
        (1, 2, 3.0),
        (1, 3, 5.0),
    )
    feeder.rows["ratings"] = [(*row, START, START) for row in rating_rows]
    for batch_id in range(N_INPUT_BATCHES):
        feeder.deliver(batch_id)
    ratings.count_daily_ratings(*feeder.streams(), feeder.output)
    assert batches == [[(1, 1), (2, 1)], [(2, 2)], [(3, 1)]]


def test_user_means(spark, built_dir, tmp_path, monkeypatch):
    rating_log = read_table(spark, built_dir, "ratings")
    table = StreamFileFeeder(spark, tmp_path, "rating_changes").run_with_stops(
        lambda changes, output: ratings.track_user_means(rating_log, changes, output),
        monkeypatch,
        2,
    )
    assert_matches_sql(table, built_dir, streams_sql.MEANS_AFTER_CHANGES)


def test_requests_are_scored_exactly_once(spark, built_dir, tmp_path, monkeypatch):
    users, movies = inputs.vectors(spark, built_dir)
    table = StreamFileFeeder(spark, tmp_path, "score_requests").run_with_replays(
        lambda stream, output: serving.score_request_stream(
            stream, users, movies, output
        )
    )
    assert_matches_sql(table, built_dir, streams_sql.REQUEST_SCORES)


def test_feedback_join_is_independent_of_arrival_order(
    spark, built_dir, tmp_path, monkeypatch
):
    feeder = StreamFileFeeder(spark, tmp_path, "score_requests", "rating_changes")
    table = feeder.run_with_stops(serving.match_feedback, monkeypatch, 1)
    assert_matches_sql(table, built_dir, streams_sql.FIRST_FEEDBACK)


def test_feedback_without_adaptive_execution(spark, built_dir, configure):
    configure({"spark.sql.adaptive.enabled": False})
    table = streams.stream_request_feedback(spark, built_dir)
    assert_matches_sql(table, built_dir, streams_sql.FIRST_FEEDBACK)


def test_live_accuracy(spark, built_dir, tmp_path, monkeypatch):
    model = NeighbourModel.fit(inputs.load_latest_ratings(spark, built_dir))
    table = StreamFileFeeder(spark, tmp_path, "rating_changes").run_with_stops(
        lambda changes, output: serving.monitor_accuracy(model, changes, output),
        monkeypatch,
        1,
    )
    assert_matches_sql(table, built_dir, streams_sql.DAILY_ACCURACY)


def test_fold_in(spark, built_dir, tmp_path, monkeypatch):
    rating_log = read_table(spark, built_dir, "ratings")
    movie_vectors = inputs.movie_vectors(spark, built_dir)
    table = StreamFileFeeder(spark, tmp_path, "rating_changes").run_with_stops(
        lambda changes, output: factors.fold_in_users(
            rating_log, changes, movie_vectors, output
        ),
        monkeypatch,
        2,
    )
    movies, y = read_vectors(built_dir, "movie")
    changed_users = {row[0] for row in read_cells(built_dir, "decided")}
    matrix = Matrix.of(read_cells(built_dir, "changed"), changed_users, movies)
    assert_same_rows(table, zip(matrix.users, solve(matrix.values, y).tolist()))


def test_online_training_is_idempotent_on_replay(
    spark, built_dir, tmp_path, monkeypatch
):
    def train(changes, output):
        rating_log = read_table(spark, built_dir, "ratings")
        initial_vectors = inputs.vectors(spark, built_dir)
        return union_factors(
            *factors.train_online(rating_log, changes, *initial_vectors, output)
        )

    baseline = StreamFileFeeder(spark, tmp_path / "calm", "rating_changes")
    for batch_id in range(N_INPUT_BATCHES):
        baseline.deliver(batch_id)
    interrupted = StreamFileFeeder(spark, tmp_path / "stopped", "rating_changes")
    expected = train(*baseline.streams(), baseline.output)
    assert_same_rows(interrupted.run_with_stops(train, monkeypatch, 6), expected)

    # After three incremental updates, the last batch's movie vectors match a refit against all users.
    trained = {(side, key): vector for side, key, vector in collect_rows(expected)}
    last_batch = spark.read.parquet(
        f"{baseline.folder}/rating_changes.parquet/{N_INPUT_BATCHES - 1}.parquet"
    )
    last_batch = filter_valid_changes(last_batch).select("movie_id").distinct()
    users = [key for side, key in trained if side == "user"]
    matrix = Matrix.of(
        read_cells(built_dir, "changed"),
        users,
        [key for (key,) in collect_rows(last_batch)],
    )
    refitted = solve(
        matrix.values.T, np.array([trained["user", key] for key in matrix.users])
    )
    assert np.allclose(
        refitted, [trained["movie", key] for key in matrix.movies], atol=1e-9
    )
