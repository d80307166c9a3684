"""Tests for matrix factorisation and factor queries against a dense NumPy reference."""

from itertools import islice

import numpy as np
import pytest

from tastemesh.operators.als import iterate_als, fit_als
from tastemesh.operators.losses import AllCells, ImplicitFeedbackLoss, RatedCellsLoss
from tastemesh.plans import factorisation, inputs, streams, vectors
from tests.support.compare import assert_same_rows, collect_rows, run_sql
from tests.support.dense import (
    Matrix,
    to_factor_rows,
    init_random_factors,
    read_cells,
    read_vectors,
    solve,
)


def test_recommends_best_movie_per_matrix_row(spark, data_dir):
    matrix = Matrix.of_file(data_dir)
    assert_same_rows(
        factorisation.als_recommender_job(spark, data_dir), matrix.best(*matrix.fit())
    )


def test_training_report(spark, data_dir):
    matrix = Matrix.of_file(data_dir)
    errors = [matrix.rmse(x, y) for x, y in islice(matrix.iterations(), 10)]
    expected = [
        (iteration, rmse, np.mean(errors)) for iteration, rmse in enumerate(errors, 1)
    ]
    assert_same_rows(factorisation.als_training_report_job(spark, data_dir), expected)


def test_score_matrix_keeps_all_zero_rows_and_columns(spark, data_dir):
    matrix = Matrix.of_file(data_dir)
    assert_same_rows(
        factorisation.als_score_matrix(spark, data_dir), _score_all_cells(matrix)
    )


def test_training_stops_when_rmse_converges(spark, data_dir):
    matrix, expected = Matrix.of_file(data_dir), []
    for iteration, (x, y) in enumerate(islice(matrix.iterations(), 100), 1):
        rmse = matrix.rmse(x, y)
        expected.append(
            (iteration, rmse, iteration > 1 and abs(rmse - expected[-1][1]) < 1e-4)
        )
        if expected[-1][2]:
            break
    assert_same_rows(factorisation.als_until_converged(spark, data_dir), expected)


def test_ratings_to_als_job_reports_original_ids(spark, data_dir):
    matrix = Matrix.of(read_cells(data_dir, log="panel_ratings"))
    fit = matrix.fit(start=init_random_factors(range(1, len(matrix.movies) + 1)))
    assert_same_rows(
        factorisation.ratings_to_als_job(spark, data_dir), matrix.best(*fit)
    )


def test_fits_factors_from_rating_log(spark, data_dir):
    matrix = Matrix.of(read_cells(data_dir))
    x, y = matrix.fit()
    expected = to_factor_rows(matrix.users, x, "user") + to_factor_rows(
        matrix.movies, y, "movie"
    )
    assert_same_rows(factorisation.als_fit_factors(spark, data_dir), expected)


def test_resumed_run_matches_uninterrupted_run(spark, data_dir):
    matrix = Matrix.of(read_cells(data_dir))
    expected = [
        (
            iteration,
            1 if iteration <= 4 else 2,
            matrix.rmse(x, y),
            matrix.objective(x, y),
        )
        for iteration, (x, y) in enumerate(islice(matrix.iterations(), 10), 1)
    ]
    curve = sorted(collect_rows(factorisation.als_resume_job(spark, data_dir)))
    assert_same_rows(curve, expected)
    assert (np.diff([objective for *_, objective in curve]) <= 0).all()


def test_warm_start(spark, data_dir):
    matrix = Matrix.of(read_cells(data_dir, "changed"))
    stored_factors = dict(zip(*read_vectors(data_dir, "movie")))
    initial_factors = np.array(
        [stored_factors.get(movie, np.zeros(15)) for movie in matrix.movies]
    )
    _, y = matrix.fit(3, start=initial_factors)
    assert_same_rows(
        factorisation.als_warm_start(spark, data_dir), to_factor_rows(matrix.movies, y)
    )


def test_unseen_recommendations(spark, data_dir):
    matrix = Matrix.of(read_cells(data_dir))
    titles = _read_titles(data_dir)
    expected = [(*row, titles.get(row[2])) for row in matrix.top_unseen(*matrix.fit())]
    assert_same_rows(
        factorisation.als_unseen_recommendations(spark, data_dir), expected
    )


def test_explanations(spark, data_dir):
    matrix = Matrix.of(read_cells(data_dir))
    expected = []
    titles = _read_titles(data_dir)
    (_, previous_y), (x, y) = islice(matrix.iterations(), 8, 10)
    weights = solve(np.eye(len(previous_y)), previous_y) @ y.T
    for user, rank, movie, score in matrix.top_unseen(x, y):
        row = matrix.users.index(user)
        contributions = matrix.values[row] * weights[:, matrix.movies.index(movie)]
        assert contributions.sum() == pytest.approx(score, abs=1e-9)
        rated = sorted(
            np.flatnonzero(matrix.present[row]),
            key=lambda c: -round(contributions[c], 9),
        )
        for reason_rank, column in enumerate(rated[:3], 1):
            reason = matrix.movies[column]
            details = (
                reason,
                titles.get(reason),
                matrix.values[row, column],
                contributions[column],
            )
            expected.append(
                (user, rank, reason_rank, movie, titles.get(movie), score, *details)
            )
    assert_same_rows(factorisation.als_explanation_job(spark, data_dir), expected)


def test_ranking_quality(spark, data_dir):
    matrix = Matrix.of(read_cells(data_dir, "train"))
    recommended = {
        (user, movie) for user, _, movie, _ in matrix.top_unseen(*matrix.fit())
    }
    relevant = {cell[:2] for cell in read_cells(data_dir, "held_out") if cell[2] >= 4}
    users = {user for user, _ in relevant}
    hits = len(recommended & relevant)
    expected = (
        len(users),
        len(users & {user for user, _ in recommended}),
        hits,
        hits / (5 * len(users)),
    )
    assert_same_rows(factorisation.als_ranking_quality(spark, data_dir), [expected])


def test_parameter_grid(spark, data_dir):
    matrix = Matrix.of(read_cells(data_dir, "train", "panel_ratings"))
    held_out = {cell[:2] for cell in read_cells(data_dir, "held_out", "panel_ratings")}
    expected = []
    for rank in (5, 15, 25):
        for reg in (0.001, 0.1):
            fit = matrix.fit(rank=rank, reg=reg)
            hits = sum(
                recommendation[:2] in held_out for recommendation in matrix.best(*fit)
            )
            expected.append((rank, reg, matrix.rmse(*fit), hits))
    assert_same_rows(factorisation.als_parameter_grid(spark, data_dir), expected)


def test_refit_users(spark, data_dir):
    movies, y = read_vectors(data_dir, "movie")
    matrix = Matrix.of(read_cells(data_dir), movies=movies)
    expected = to_factor_rows(matrix.users, solve(matrix.values, y))
    assert_same_rows(vectors.refit_user_factors(spark, data_dir), expected)


def test_refit_movies(spark, data_dir):
    users, x = read_vectors(data_dir, "user")
    cells = read_cells(data_dir)
    catalogue_ids = run_sql(data_dir, "FROM movies")["movie_id"].to_pylist()
    matrix = Matrix.of(cells, users, {cell[1] for cell in cells}.union(catalogue_ids))
    expected = to_factor_rows(matrix.movies, solve(matrix.values.T, x))
    assert_same_rows(vectors.refit_movie_factors(spark, data_dir), expected)


def test_stream_folds_in_changed_users(spark, data_dir):
    movies, y = read_vectors(data_dir, "movie")
    changed_users = {cell[0] for cell in read_cells(data_dir, "decided")}
    matrix = Matrix.of(read_cells(data_dir, "changed"), changed_users, movies)
    expected = to_factor_rows(matrix.users, solve(matrix.values, y))
    assert_same_rows(streams.stream_user_fold_in(spark, data_dir), expected)


def test_stream_updates_user_and_movie_factors(spark, data_dir):
    cells = read_cells(data_dir, "changed")
    changes = read_cells(data_dir, "decided")
    users, movies = (
        dict(zip(*read_vectors(data_dir, side))) for side in ("user", "movie")
    )
    rows = Matrix.of(cells, {change[0] for change in changes}, movies)
    users |= zip(
        rows.users, solve(rows.values, np.array([movies[key] for key in rows.movies]))
    )
    columns = Matrix.of(cells, users, {change[1] for change in changes})
    x = np.array([users[key] for key in columns.users])
    movies |= zip(columns.movies, solve(columns.values.T, x))
    expected = to_factor_rows(users, users.values(), "user")
    expected += to_factor_rows(movies, movies.values(), "movie")
    assert_same_rows(streams.stream_online_factor_training(spark, data_dir), expected)


def test_splitting_catalogue_into_blocks_preserves_scores(
    spark, built_dir, tight_limits
):
    expected = _score_all_cells(Matrix.of_file(built_dir))
    assert_same_rows(factorisation.als_score_matrix(spark, built_dir), expected)


@pytest.mark.parametrize(
    "limit, value", [("task_sum_bytes", 10_000), ("tile_rows", 30)]
)
@pytest.mark.parametrize(
    "loss",
    [AllCells(3, 0.1), RatedCellsLoss(3, 2.0), ImplicitFeedbackLoss(3, 2.0, 4.0)],
    ids=repr,
)
def test_each_loss_matches_weighted_least_squares(
    spark, built_dir, configure, loss, limit, value
):
    configure({f"spark.tastemesh.{limit}": value})
    matrix = Matrix.of(read_cells(built_dir))
    weights = {
        AllCells: np.ones(matrix.values.shape),
        RatedCellsLoss: 1.0 * matrix.present,
        ImplicitFeedbackLoss: 1 + 4.0 * matrix.present,
    }[type(loss)]

    def solve_factors(values, weights, fixed):
        ridge = (
            loss.reg
            * (len(fixed) if isinstance(loss, AllCells) else 1)
            * np.eye(loss.rank)
        )
        systems = [
            (fixed.T * w @ fixed + ridge, w * r @ fixed)
            for r, w in zip(values, weights)
        ]
        return np.array([np.linalg.solve(*system) for system in systems])

    y = init_random_factors(matrix.movies, loss.rank)
    for _ in range(2):
        x = solve_factors(matrix.values, weights, y)
        y = solve_factors(matrix.values.T, weights.T, x)
    fit = fit_als(inputs.load_latest_ratings(spark, built_dir), loss, 2)
    assert_same_rows(fit.users(), zip(matrix.users, x.tolist()))
    assert_same_rows(fit.movies(), zip(matrix.movies, y.tolist()))


def test_iterations_match_hand_computed_values(spark):
    cells = [(1, 1, 5.0), (1, 2, 3.0), (2, 1, 4.0), (2, 3, 1.0)]
    ratings = spark.createDataFrame(cells, "user_id long, movie_id long, rating double")
    fits = iterate_als(
        ratings,
        AllCells(1, 0.1),
        lambda ids, _: ids.selectExpr("*", "array(1D) AS features"),
    )
    first, second, third = islice(fits, 3)
    assert_same_rows(first.users(), [(1, [8 / 3.3]), (2, [5 / 3.3])])
    assert_same_rows(
        first.movies(), [(1, [2.171576]), (2, [0.868631]), (3, [0.180965])], 1e-6
    )
    # The objective decreases monotonically, but the RMSE may increase.
    assert_same_rows(
        [(fit.error.objective, fit.error.rmse) for fit in (first, second, third)],
        [(7.377080, 0.798403), (7.277271, 0.795718), (7.224258, 0.796018)],
        1e-6,
    )


def test_regularisation_is_required():
    with pytest.raises(ValueError):
        AllCells(reg=0.0)


def _read_titles(data_dir: str) -> dict:
    return dict(
        collect_rows(
            run_sql(data_dir, "SELECT movie_id, title FROM movies ORDER BY entry_no")
        )
    )


def _score_all_cells(matrix: Matrix) -> list[tuple]:
    x, y = matrix.fit()
    return [
        (
            matrix.users[row],
            matrix.movies[column],
            score,
            bool(matrix.values[row, column] >= 0.5),
        )
        for (row, column), score in np.ndenumerate(x @ y.T)
    ]
