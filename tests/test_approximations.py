"""Tests that approximate queries meet their error bounds and trained models beat their baselines."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tastemesh.functions import cells, probes
from tastemesh.operators.ratings import RATING_COLUMNS
from tastemesh.operators.similarity import Comparison, explode_neighbour_lists
from tastemesh.plans import (
    factorisation,
    profiling,
    similarity,
    similarity_sql,
    vectors,
)
from tests.support.compare import assert_same_rows, collect_rows, run_sql
from tests.support.dense import Matrix, read_cells, read_vectors
from tests.support.tables import START, write_data_dir


@pytest.fixture(params=["medium_dir", "built_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


def test_activity_quantiles(spark, any_dir):
    ratings = read_cells(any_dir)
    rows = collect_rows(profiling.approx_activity_quantiles(spark, any_dir))
    assert len(rows) == 14
    for side, pct, n_ids, estimate in rows:
        counts = np.sort(
            list(Counter(row[side == "movie"] for row in ratings).values())
        )
        ranks = np.flatnonzero(counts == estimate) + 1
        assert n_ids == len(counts)
        assert abs(ranks - pct * n_ids / 100).min() <= 0.001 * n_ids + 1


def test_approximate_neighbours(spark, any_dir):
    exact = collect_rows(run_sql(any_dir, similarity_sql.USER_SIMILARITIES))
    pair_stats = {frozenset(row[:2]): row[2:] for row in exact}
    expected = {
        (row[0], row[2])
        for row in collect_rows(run_sql(any_dir, similarity_sql.USER_NEIGHBOURS))
    }
    rows = collect_rows(similarity.approx_user_neighbours(spark, any_dir))
    assert np.allclose(
        [row[3:] for row in rows], [pair_stats[frozenset(row[:2])] for row in rows]
    )
    assert len(expected & {row[:2] for row in rows}) >= 0.9 * len(expected)
    assert len({row[0] for row in rows}) >= 0.9 * len({user for user, _ in expected})
    _assert_ranked(
        [(user, rank, neighbour, score) for user, neighbour, rank, score, _ in rows]
    )


def test_sampled_probes_find_neighbours_without_shared_rare_movies(spark):
    shared = [
        (user, movie, 1.0 + user * movie % 4)
        for user in range(12)
        for movie in range(10)
    ]
    unshared = [
        (user, 100 * (user + 1) + i, 3.0) for user in range(12) for i in range(30)
    ]
    exact = Comparison.of(spark.createDataFrame(shared + unshared, RATING_COLUMNS))
    actual = collect_rows(
        explode_neighbour_lists(
            Comparison(exact.histories, miss_rate=0.05).neighbour_lists()
        )
    )
    assert len(actual) == 12 * 11
    assert_same_rows(actual, explode_neighbour_lists(exact.neighbour_lists()))


def test_miss_rate_is_bounded_for_isolated_pairs_with_minimum_overlap(spark):
    shared = [(user, user // 2 * 10 + i, 3.0) for user in range(600) for i in range(10)]
    unshared = [
        (user, -20 * user - i - 1, 3.0) for user in range(600) for i in range(20)
    ]
    histories_df = Comparison.of(
        spark.createDataFrame(shared + unshared, RATING_COLUMNS)
    ).histories
    # Users in the same block are always compared, so assign each user to a separate block.
    histories_df = histories_df.withColumn("circle", histories_df.user_id)
    assert (
        0.75 * 600
        < Comparison(histories_df, miss_rate=0.2).neighbour_lists().count()
        < 600
    )


def test_approximate_recommendations(spark, any_dir):
    _check_recommendations(spark, any_dir)


def test_approximate_similar_movies(spark, any_dir):
    _check_similar_movies(spark, any_dir)


@pytest.mark.parametrize("n_movies", [50, 499, 500])
def test_index_meets_recall_target_on_small_catalogues(spark, tmp_path, n_movies):
    users, movies = np.split(
        np.random.default_rng(4).normal(size=(300 + n_movies, 15)), [300]
    )
    tables = {"user_vectors": users, "movie_vectors": movies}
    tables = {name: list(enumerate(rows.tolist())) for name, rows in tables.items()}
    _check_recommendations(spark, write_data_dir(tmp_path, **tables))


@pytest.mark.parametrize("shard_size", [131_072, 8_000])
def test_index_widens_search_for_low_rank_movie_vectors(
    spark, tmp_path, configure, shard_size
):
    configure({"spark.tastemesh.tile_vectors": shard_size})
    tables = zip(("user_vectors", "movie_vectors"), _make_users_and_low_rank_movies())
    tables = {name: list(enumerate(rows.tolist())) for name, rows in tables}
    _check_recommendations(spark, write_data_dir(tmp_path, **tables))


def test_tuning_narrows_search_only_when_recall_target_is_met():
    def compute_recall(search, exact) -> float:
        return np.mean(search.merits >= exact.merits[:, -1:] - 1e-9)

    (x, low_rank_y), no_exclusions = _make_users_and_low_rank_movies(), (
        np.zeros(0, int),
        np.zeros(0, int),
    )
    exact = cells.TopNSearch(x, low_rank_y, no_exclusions, 5)
    assert (
        compute_recall(
            cells.TopNSearch(x, low_rank_y, no_exclusions, 5, reach=0.75), exact
        )
        < 0.9
    )
    assert (
        compute_recall(
            cells.tune_search_for_recall(x, low_rank_y, no_exclusions, 5, recall=0.9),
            exact,
        )
        >= 0.9
    )
    gaussian_y = np.random.default_rng(1).normal(size=(3_000, 15))
    exact, tuned = (
        cells.tune_search_for_recall(x, gaussian_y, no_exclusions, 5, recall=r)
        for r in (1, 0.9)
    )
    assert compute_recall(tuned, exact) >= 0.9 and tuned.n_scores < 0.8 * exact.n_scores


def test_index_handles_unclustered_vectors_duplicates_and_dense_histories(
    spark, tmp_path, configure
):
    configure({"spark.tastemesh.tile_vectors": 200})
    rng = np.random.default_rng(3)
    movies = rng.normal(size=(1_200, 15))
    movies[::3] = movies[0]
    ratings = [
        (user, movie, 3.0, START, START)
        for user in range(3)
        for movie in range(user * 3, 1_200)
    ]
    data_dir = write_data_dir(
        tmp_path,
        ratings=ratings,
        user_vectors=list(enumerate(rng.normal(size=(700, 15)).tolist())),
        movie_vectors=list(enumerate(movies.tolist())),
    )
    _check_recommendations(spark, data_dir)
    _check_similar_movies(spark, data_dir)


def test_probes_score_smaller_fraction_as_catalogue_grows(monkeypatch):
    score_counts = []
    exact_nearest = probes.exact_nearest

    def exact_nearest_spy(x, y, *args):
        score_counts[-1] += len(x) * len(y)
        return exact_nearest(x, y, *args)

    monkeypatch.setattr(probes, "exact_nearest", exact_nearest_spy)
    for n_movies in (10_000, 40_000):
        y = _make_clustered_unit_vectors(n_movies)
        score_counts.append(0)
        row_idx, _, scores = map(
            np.concatenate, zip(*probes.approximate_nearest(y, y, 6, 0.02))
        )
        thresholds = np.sort(y[:300] @ y.T)[:, -6]
        sample_mask = row_idx < 300
        assert (np.bincount(row_idx, minlength=n_movies) == 6).all()
        assert (
            np.mean(scores[sample_mask] >= thresholds[row_idx[sample_mask]] - 1e-9)
            >= 0.95
        )
    assert score_counts[1] < 8 * score_counts[0] and score_counts[1] < 0.08 * 40_000**2


@pytest.mark.parametrize("n_movies, shard_size", [(5_000, 4_800), (300, 16), (40, 4)])
def test_similar_movies_are_found_across_shards(
    spark, tmp_path, configure, n_movies, shard_size
):
    configure({"spark.tastemesh.tile_vectors": shard_size})
    movies = list(enumerate(_make_clustered_unit_vectors(n_movies).tolist()))
    _check_similar_movies(spark, write_data_dir(tmp_path, movie_vectors=movies))


def test_taste_clusters(spark, any_dir, medium_dir):
    users, x = read_vectors(any_dir, "user")
    rows = sorted(collect_rows(vectors.user_taste_clusters(spark, any_dir)))
    ids, labels, distances = map(np.array, zip(*rows))
    assert ids.tolist() == users and set(labels) <= set(range(12))
    centroids = {label: x[labels == label].mean(axis=0) for label in set(labels)}
    centroid_distances = {
        label: np.linalg.norm(x - centroid, axis=1)
        for label, centroid in centroids.items()
    }
    assert np.allclose(
        distances, [centroid_distances[label][i] for i, label in enumerate(labels)]
    )
    assert (
        np.mean(distances <= np.min(list(centroid_distances.values()), axis=0) + 1e-9)
        >= 0.98
    )
    if any_dir == medium_dir:
        assert np.sum(distances**2) <= 0.45 * np.sum((x - x.mean(axis=0)) ** 2)


def test_identical_vectors(spark, tmp_path):
    duplicates = [(key, [0.5] * 15) for key in range(600)]
    data_dir = write_data_dir(
        tmp_path, user_vectors=duplicates[:3], movie_vectors=duplicates
    )
    assert_same_rows(
        vectors.user_taste_clusters(spark, data_dir),
        [(user, 0, 0.0) for user in range(3)],
    )
    _check_recommendations(spark, data_dir)
    _check_similar_movies(spark, data_dir)


def test_rated_cells_model(spark, any_dir, medium_dir):
    rows = collect_rows(factorisation.rated_cells_factor_model(spark, any_dir))
    assert_same_rows([row[:3] for row in rows], read_cells(any_dir, "held_out"))
    assert all(0.5 <= row[3] <= 5 for row in rows)
    if any_dir == medium_dir:
        ratings_by_user = defaultdict(list)
        for user, _, rating in read_cells(any_dir, "train"):
            ratings_by_user[user].append(rating)
        means = {
            user: np.mean(values)
            for user, values in ratings_by_user.items()
            if len(values) >= 10
        }
        errors = [(p - r, means[user] - r) for user, _, r, p in rows if user in means]
        model_error, baseline_error = np.linalg.norm(errors, axis=0)
        assert model_error <= 0.85 * baseline_error


def test_implicit_feedback_model(spark, any_dir, medium_dir):
    train, held_out = (
        [row for row in read_cells(any_dir, split, "panel_ratings") if row[2] >= 0.5]
        for split in ("train", "held_out")
    )
    matrix = Matrix.of(train)
    rating_counts = matrix.present.sum(axis=0)[:, None]
    popularity_rows = matrix.top_unseen(np.ones((len(matrix.users), 1)), rating_counts)
    rows = collect_rows(factorisation.implicit_feedback_recommendations(spark, any_dir))
    _assert_ranked(rows)
    assert {row[:2] for row in rows} == {row[:2] for row in popularity_rows}
    model_pairs, baseline_pairs = (
        {(row[0], row[2]) for row in recs} for recs in (rows, popularity_rows)
    )
    assert not model_pairs & {row[:2] for row in train}
    if any_dir == medium_dir:
        held_out_pairs = {row[:2] for row in held_out}
        assert len(model_pairs & held_out_pairs) >= 1.15 * len(
            baseline_pairs & held_out_pairs
        )


def _make_clustered_unit_vectors(n_vectors: int) -> np.ndarray:
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(20, 15))[rng.integers(20, size=n_vectors)]
    points = centres + rng.normal(scale=0.5, size=centres.shape)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _make_users_and_low_rank_movies() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(0)
    basis = np.linalg.qr(rng.normal(size=(15, 15)))[0][:3]
    return rng.normal(size=(1_000, 15)), rng.uniform(-1, 1, (20_000, 3)) @ basis


def _check_recommendations(spark, data_dir: str) -> None:
    (users, x), (movies, y) = read_vectors(data_dir, "user"), read_vectors(
        data_dir, "movie"
    )
    matrix = Matrix.of(read_cells(data_dir), users, movies)
    rows = collect_rows(vectors.approx_factor_recommendations(spark, data_dir))
    _assert_high_recall(rows, matrix, x, y)


def _check_similar_movies(spark, data_dir: str) -> None:
    movie_vectors = zip(*read_vectors(data_dir, "movie"))
    unit_vectors = {
        key: vector / np.linalg.norm(vector)
        for key, vector in movie_vectors
        if vector.any()
    }
    matrix = Matrix.of([(key, key, 1.0) for key in unit_vectors])
    y = np.array(list(unit_vectors.values()))
    _assert_high_recall(
        collect_rows(vectors.approx_similar_movies(spark, data_dir)), matrix, y, y
    )


def _assert_high_recall(
    rows: list[tuple], excluded: Matrix, x: np.ndarray, y: np.ndarray
) -> None:
    expected = excluded.top_unseen(x, y)
    _assert_ranked(rows)
    assert sorted(row[:2] for row in rows) == [row[:2] for row in expected]
    users, _, movies, scores = zip(*rows)
    row_idx = np.searchsorted(excluded.users, users)
    col_idx = np.searchsorted(excluded.movies, movies)
    assert not excluded.present[row_idx, col_idx].any()
    assert np.allclose(scores, (x[row_idx] * y[col_idx]).sum(axis=1), rtol=0, atol=1e-9)
    thresholds = {user: score for user, _, _, score in expected}
    assert (
        np.mean(
            [score >= thresholds[user] - 1e-9 for user, score in zip(users, scores)]
        )
        >= 0.9
    )


def _assert_ranked(rows: list[tuple]) -> None:
    """Assert that (query_id, rank, item, score) rows are ranked correctly for each query id.

    Ranks run consecutively from 1 by descending score, with ties broken by ascending item id.
    """
    rankings = defaultdict(list)
    for query_id, rank, item, score in sorted(rows):
        rankings[query_id].append((-round(score, 9), item))
        assert rank == len(rankings[query_id])
    assert all(entries == sorted(set(entries)) for entries in rankings.values())
