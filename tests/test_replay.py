"""Point-in-time correctness: replayed requests reflect exactly the changes made before them."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
from pyspark.sql import functions as F

from tastemesh.operators.replay import TIME_BUCKET_SECONDS, aggregate_prior_events
from tastemesh.plans import vectors
from tests.support.compare import assert_same_rows, collect_rows, run_sql
from tests.support.dense import read_cells, read_vectors, solve
from tests.support.tables import FEED_START, START, write_data_dir

NON_NULL_KEYS_FILTER = "user_id IS NOT NULL AND movie_id IS NOT NULL"


def replay_sequentially(data_dir: str) -> list[tuple]:
    movies, y = read_vectors(data_dir, "movie")
    snapshot = defaultdict(dict)
    changes = defaultdict(list)
    for user, movie, rating in read_cells(data_dir):
        snapshot[user][movie] = rating
    changes_sql = f"""
        SELECT user_id, changed_at, movie_id, if(is_delete, NULL, rating) FROM rating_changes
        WHERE {NON_NULL_KEYS_FILTER} AND (is_delete OR isfinite(rating)) ORDER BY changed_at, change_id"""
    for user, *change in collect_rows(run_sql(data_dir, changes_sql)):
        changes[user].append(change)

    def score(history: dict, movie: int) -> float | None:
        vector = solve(np.array([history.get(other) or 0.0 for other in movies]), y)
        return float(vector @ y[movies.index(movie)]) if movie in movies else None

    rows = []
    requests = run_sql(
        data_dir, f"SELECT DISTINCT * FROM score_requests WHERE {NON_NULL_KEYS_FILTER}"
    )
    for request_id, user, movie, requested_at in collect_rows(requests):
        history = snapshot[user] | {
            key: rating for ts, key, rating in changes[user] if ts < requested_at
        }
        n_ratings = sum(rating is not None for rating in history.values())
        scores = score(history, movie), score(snapshot[user], movie)
        rows.append((request_id, user, movie, n_ratings, history.get(movie), *scores))
    return rows


def test_replay_matches_per_request_refit(spark, data_dir):
    replay = vectors.request_replay_job(spark, data_dir)
    assert_same_rows(replay, replay_sequentially(data_dir))
    assert dict(replay.dtypes)["n_ratings"] == "bigint"


def test_changes_apply_strictly_after_timestamp_and_highest_id_breaks_ties(
    spark, tmp_path
):
    change_times = [FEED_START + timedelta(hours=i) for i in range(3)]
    request_times = [
        ts + timedelta(microseconds=offset) for ts in change_times for offset in (0, 1)
    ]
    changes = [
        (2, 4.0, False, 0),
        (1, 3.0, False, 0),
        (0, None, True, 1),
        (3, 1.0, False, 2),
    ]
    input_dir = write_data_dir(
        tmp_path,
        ratings=[
            (1, 7, 2.0, change_times[-1] + timedelta(days=9), START),
            (1, 8, 5.0, START, START),
        ],
        rating_changes=[
            (change_id, 1, 7, *change, change_times[hour])
            for change_id, *change, hour in changes
        ]
        * 2,
        score_requests=[
            (request_id, 1, 7, ts) for request_id, ts in enumerate(request_times)
        ]
        * 2,
        movie_vectors=[(7, [1.0] + [0.0] * 14)],
    )
    as_of_ratings = enumerate([2.0, 4.0, 4.0, None, None, 1.0])
    expected = [
        (request_id, 1, 7, 1 + bool(r), r, (r or 0) / 1.001, 2 / 1.001)
        for request_id, r in as_of_ratings
    ]
    assert_same_rows(vectors.request_replay_job(spark, input_dir), expected)


def test_hot_key_running_total_is_spread_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    time_expr = f"timestamp_seconds(id div 2 * {TIME_BUCKET_SECONDS // 20}) AS moment"
    totals = aggregate_prior_events(
        spark.range(4_000).selectExpr("0 AS key", time_expr, "1 AS n"), ["key"], F.sum
    )
    rows = collect_rows(totals.select("moment", "n", F.spark_partition_id()))
    assert [n for _, n, _ in sorted(rows)] == [None, *range(2, 4_000, 2)]
    assert len({partition_id for *_, partition_id in rows}) == 8
