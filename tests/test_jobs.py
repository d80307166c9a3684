"""End-to-end tests for batch jobs on text files: reports, reruns, restarts and the CLI."""

import json
from datetime import timedelta
from itertools import islice
from pathlib import Path

import numpy as np
import pytest

from tastemesh import cli
from tastemesh.jobs import loading, neighbour_reports, publishing, training
from tastemesh.operators.keyed import stack
from tastemesh.operators.losses import AllCells
from tastemesh.operators.neighbours import NeighbourModel
from tastemesh.operators.ratings import RATING_COLUMNS, apply_changes
from tastemesh.operators.similarity import Comparison
from tastemesh.parallel import run_concurrently
from tastemesh.plans import (
    evaluation_sql,
    ingestion_sql,
    inputs,
    recommendations_sql,
    similarity_sql,
)
from tastemesh.plans import inputs_sql as sql
from tastemesh.sources import versions
from tastemesh.sources.rating_table import RatingTable
from tastemesh.sources.tables import SCHEMAS, read_table, create_small_df
from tastemesh.sources.versions import VersionedDirectory
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    run_sql,
)
from tests.support.dense import Matrix, init_random_factors, read_cells
from tests.support.tables import FEED_START, make_edge_case_tables


@pytest.fixture
def files(tmp_path) -> list[str]:
    """Write the edge-case rating, movie and matrix lines to text files and return the paths."""
    paths = []
    for name in ("rating_lines", "movie_lines", "matrix_lines"):
        lines = [line or "" for _, line in sorted(make_edge_case_tables()[name])]
        paths.append(_write_text_file(tmp_path / f"{name}.csv", lines))
    return paths


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that uses a fixed output path and returns the printed directory."""

    def run_command(*arguments: str) -> Path:
        cli.main([*arguments, "--output", str(tmp_path / "output")])
        return Path(capsys.readouterr().out.splitlines()[-1])

    return run_command


def test_recommend_reports_counts_errors_and_recommended_titles(
    spark, built_dir, files, run
):
    folder = run("recommend", *files[:2])
    expected = collect_rows(
        run_sql(built_dir, recommendations_sql.RECOMMENDATIONS_FROM_FILES)
    )
    assert_same_rows(spark.read.parquet(f"{folder}/recommendations"), expected)

    n_ratings, n_movies, *curve, titles_line = _read_output_lines(folder / "report")
    assert (
        n_ratings
        == f"Loaded ratings: {len(run_sql(built_dir, ingestion_sql.TYPED_RATINGS))}"
    )
    assert (
        n_movies
        == f"Loaded movies: {len(run_sql(built_dir, ingestion_sql.WHOLE_TITLES))}"
    )
    _assert_error_curve(curve, built_dir)
    user, titles = titles_line.split("\t")
    assert (user, json.loads(titles)) == (
        "3",
        [row[4] for row in sorted(expected) if row[0] == 3],
    )


def test_evaluate_writes_error_curve_in_order(built_dir, files, run):
    _assert_error_curve(
        _read_output_lines(run("evaluate", files[0]) / "report"), built_dir
    )


def test_recommend_accepts_k_length_and_sizes_options(spark, built_dir, files, run):
    folder = run(
        "recommend", *files[:2], "--k", "2", "--length", "3", "--sizes", "10", "30"
    )
    expected = NeighbourModel.fit(
        inputs.load_file_split(spark, built_dir)[0], k=2
    ).recommend(3)
    stored = spark.read.parquet(f"{folder}/recommendations")
    assert_same_rows(stored.drop("title"), expected.drop("weight", "support"))
    _assert_error_curve(
        _read_output_lines(folder / "report")[2:-1], built_dir, [10, 30]
    )


def test_compare_reports_both_models(spark, built_dir, files, run):
    def run_query(query: str) -> list[tuple]:
        ctes = (
            sql.FILE_RATINGS_CTE,
            sql.split("file_ratings"),
            sql.model("train"),
            sql.FILE_TITLES_CTE,
        )
        unseen_cte = sql.lists("scores ANTI JOIN train USING (user_id, movie_id)")
        return collect_rows(run_sql(built_dir, sql.with_ctes(*ctes, unseen_cte, query)))

    matrix, titles = Matrix.of(run_query("FROM train")), dict(run_query("FROM titles"))
    held_out = {row[:2]: row[2] for row in run_query("FROM held_out")}
    recs_by_model = {
        "neighbours": run_query(
            "SELECT user_id, rank, movie_id, score FROM lists ORDER BY 1, 2"
        ),
        "als": matrix.top_unseen(*matrix.fit()),
    }
    overlap = set.intersection(
        *({(row[0], row[2]) for row in recs} for recs in recs_by_model.values())
    )
    expected = [
        (
            user,
            name,
            rank,
            m,
            score,
            titles.get(m),
            held_out.get((user, m)),
            (user, m) in overlap,
        )
        for name, recs in recs_by_model.items()
        for user, rank, m, score in recs
    ]
    folder = run("compare", *files[:2])
    assert_same_rows(spark.read.parquet(f"{folder}/lists"), expected)
    _assert_error_curve(_read_output_lines(folder / "neighbours-errors"), built_dir)
    assert len(_read_output_lines(folder / "als-errors")) == 11
    for name, recs in recs_by_model.items():
        lines = [
            line.split("\t") for line in _read_output_lines(folder / f"{name}-lists")
        ]
        written = [
            (int(user), e["movie_id"]) for user, text in lines for e in json.loads(text)
        ]
        assert written == [(row[0], row[2]) for row in recs]


@pytest.mark.parametrize("paths", [[], ["a"], ["a", "b", "c"]])
def test_recommend_requires_exactly_two_files(paths):
    with pytest.raises(SystemExit):
        cli.main(["recommend", *paths])


def test_factorise_matrix_reports_recommendations_and_errors(built_dir, files, run):
    folder = run("factorise-matrix", files[2], "--rank", "4", "--iterations", "3")
    matrix = Matrix.of_file(built_dir)
    assert _read_output_lines(folder / "recommendations") == _format_best_movie_lines(
        matrix, matrix.fit(3, rank=4)
    )
    errors = [matrix.rmse(x, y) for x, y in islice(matrix.iterations(rank=4), 3)]
    names, values = zip(
        *[line.split(": ") for line in _read_output_lines(folder / "errors")]
    )
    assert names == (*[f"RMSE after iteration {i}" for i in (1, 2, 3)], "Mean RMSE")
    assert [float(value) for value in values] == pytest.approx(
        [*errors, np.mean(errors)]
    )


def test_factorise_ratings_reports_original_ids(built_dir, run):
    folder = run(
        "factorise-ratings", f"{built_dir}/ratings.parquet", "--iterations", "2"
    )
    matrix = Matrix.of(read_cells(built_dir))
    fit = matrix.fit(2, start=init_random_factors(range(1, len(matrix.movies) + 1)))
    assert np.array_equal(
        np.loadtxt(_read_output_lines(folder / "matrix"), delimiter=","), matrix.values
    )
    assert _read_output_lines(folder / "recommendations") == _format_best_movie_lines(
        matrix, fit
    )


def test_export_preserves_order_across_part_files_and_is_replaced_on_rerun(
    spark, built_dir, tmp_path, run, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    configure({"spark.tastemesh.tile_rows": 5})
    first = run("export-matrix", f"{built_dir}/ratings.parquet")
    assert len(list(first.glob("matrix/part-*"))) > 1
    expected = Matrix.of(read_cells(built_dir)).values
    assert np.array_equal(
        np.loadtxt(_read_output_lines(first / "matrix"), delimiter=","), expected
    )

    second = run(
        "export-matrix",
        _write_text_file(tmp_path / "few.csv", ["9,5,1e-7", "8,6,2", "8,4,0"]),
    )
    assert _read_output_lines(second / "matrix") == ["0.0,0,2.0", "0,1.0E-7,0"]
    assert_same_rows(spark.read.parquet(f"{second}/rows"), [(1, 8), (2, 9)])


def test_query_stores_its_result(spark, built_dir, run):
    stored = spark.read.parquet(str(run("query", "load_movies_file", built_dir)))
    assert_matches_sql(stored, built_dir, ingestion_sql.WHOLE_TITLES)


def test_valid_lines_are_loaded_and_invalid_lines_quarantined(spark, tmp_path):
    # The malformed lines are synthetic test data.
    header = "userId,movieId,rating"
    ratings = [header, "1,1,4.0,100", header, "1,x,3", "", "2,2,3.5"]
    movies = [
        "id,title",
        '1,"Harbour, The (1999)",Drama',
        '2,"Say ""Hi"", Again"',
        '3,"Open',
    ]
    matrix = ["5,3,0", "1,2", "0,0,0", "0.49,0,0", "1,NaN,0"]
    paths = [
        _write_text_file(tmp_path / f"{i}.csv", x)
        for i, x in enumerate([ratings, movies, matrix])
    ]

    loaded = loading.load_ratings(spark, paths[0], f"{tmp_path}/ratings")
    assert_same_rows(loaded, [(1, 1, 4.0), (2, 2, 3.5)])
    titles = loading.load_movies(spark, paths[1], f"{tmp_path}/titles")
    assert_same_rows(titles, [(1, "Harbour, The (1999)"), (2, 'Say "Hi", Again')])
    cells = loading.load_matrix(spark, paths[2], f"{tmp_path}/matrix")
    assert_same_rows(cells, [(1, 1, 5.0, True), (1, 2, 3.0, True), (4, 1, 0.49, False)])
    folder = VersionedDirectory(spark, f"{tmp_path}/matrix").latest()
    assert_same_rows(spark.read.parquet(f"{folder}/users"), [(1,), (3,), (4,)])
    assert_same_rows(spark.read.parquet(f"{folder}/movies"), [(1,), (2,), (3,)])
    assert_same_rows(
        loading.quarantine_lines(spark, *paths, f"{tmp_path}/quarantine").drop("line"),
        [
            ("rating_lines", 1, "header"),
            ("rating_lines", 3, "header"),
            ("rating_lines", 4, "malformed"),
            ("rating_lines", 5, "blank"),
            ("movie_lines", 1, "header"),
            ("movie_lines", 4, "malformed"),
            ("matrix_lines", 2, "ragged"),
            ("matrix_lines", 5, "malformed"),
        ],
    )
    assert len(list(tmp_path.glob("quarantine/*/source=*"))) == 3


def test_rerun_replaces_title_report(spark, tmp_path):
    schema = "user_id long, rank int, title string"
    for rows in ([(1, 1, "Old")], [(2, 2, "Two\nLines"), (2, 1, None)]):
        neighbour_reports.write_title_report(
            spark.createDataFrame(rows, schema), str(tmp_path)
        )
    assert _read_output_lines(Path(VersionedDirectory(spark, tmp_path).latest())) == [
        '2\t[null,"Two\\nLines"]'
    ]


def test_training_ignores_partially_written_iteration(
    spark, built_dir, tmp_path, monkeypatch, run
):
    ratings = inputs.load_latest_ratings(spark, built_dir)
    output = str(tmp_path / "output")
    training.train_resumably(ratings, output, iterations=4, stop_after=2)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        _inject_failure_after_write(patch, "curve")
        training.train_resumably(ratings, output, iterations=4)

    for _ in range(2):
        run("train", f"{built_dir}/ratings.parquet", "--iterations", "4")
    curve = training.read_curve(spark, output).select("iteration", "run_no")
    assert_same_rows(curve, [(1, 1), (2, 1), (3, 2), (4, 2)])
    matrix = Matrix.of(read_cells(built_dir))
    x, y = matrix.fit(4)
    assert_same_rows(
        training.read_factors(spark, output, "user"), zip(matrix.users, x.tolist())
    )
    assert_same_rows(
        training.read_factors(spark, output, "movie"), zip(matrix.movies, y.tolist())
    )
    with pytest.raises(ValueError, match="rank 3"):
        training.train_resumably(ratings, output, AllCells(rank=3))
    with pytest.raises(ValueError, match="reg 0.5"):
        training.train_resumably(ratings, output, AllCells(reg=0.5))
    with pytest.raises(ValueError, match="with ratings"):
        training.train_resumably(ratings.limit(50), output)
    version_folders = VersionedDirectory(spark, output).versions().values()
    for folder, (x, _) in zip(version_folders, matrix.iterations()):
        users = spark.read.parquet(f"{folder}/user_factors")
        assert_same_rows(users, zip(matrix.users, x.tolist()))


def test_publishing_is_resumable_and_atomic(
    spark, built_dir, tmp_path, monkeypatch, run
):
    ratings = inputs.load_latest_ratings(spark, built_dir)
    output = str(tmp_path / "output")
    for df in (ratings.filter("user_id > 10"), ratings):
        with monkeypatch.context() as patch, pytest.raises(RuntimeError):
            _inject_failure_after_write(patch, "/histories/")
            publishing.publish_model(df, output)
    with pytest.raises(FileNotFoundError):
        publishing.load_model(spark, output)

    completed_paths = set(tmp_path.glob("output/*/means/*"))
    run("publish", f"{built_dir}/ratings.parquet")
    assert set(tmp_path.glob("output/*/means/*")) == completed_paths
    model = publishing.load_model(spark, output)
    assert_matches_sql(model.neighbours(), built_dir, similarity_sql.USER_NEIGHBOURS)
    assert_matches_sql(
        model.candidate_scores(), built_dir, recommendations_sql.CANDIDATE_SCORES
    )


def test_publishing_rejects_duplicate_user_movie_pairs(spark, built_dir, tmp_path):
    with pytest.raises(ValueError, match="more than once"):
        publishing.publish_model(read_table(spark, built_dir, "ratings"), str(tmp_path))


def test_refresh_preserves_model_parameters(spark, built_dir, tmp_path):
    ratings = inputs.load_latest_ratings(spark, built_dir)
    output = str(tmp_path)
    changes = read_table(spark, built_dir, "rating_changes")
    publishing.publish_model(ratings, output, k=5, min_overlap=7)
    assert (
        publishing.load_model(spark, output).k
        == publishing.load_model(spark, output, 9).k
        == 5
    )
    for batch in range(2):
        publishing.refresh_model(changes.filter(f"pmod(movie_id, 2) = {batch}"), output)
    rebuilt = NeighbourModel.fit(apply_changes(ratings, changes), k=5, min_overlap=7)
    model = publishing.load_model(spark, output)
    assert_same_rows(model.means, rebuilt.means)
    assert_same_rows(model.neighbours(), rebuilt.neighbours())
    assert_same_rows(model.recommend(), rebuilt.recommend())


def test_model_refresh_is_atomic_and_idempotent(
    spark, built_dir, tmp_path, monkeypatch, run
):
    changes = read_table(spark, built_dir, "rating_changes")
    output = str(tmp_path / "output")
    initial_means = publishing.publish_model(
        inputs.load_latest_ratings(spark, built_dir), output
    ).means
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        _inject_failure_after_write(patch, "/neighbours/")
        publishing.refresh_model(changes, output)
    assert_same_rows(publishing.load_model(spark, output).means, initial_means)
    refreshed_folder = run("refresh", f"{built_dir}/rating_changes.parquet")
    replayed = publishing.refresh_model(changes.union(changes), output)
    assert_matches_sql(replayed, built_dir, similarity_sql.REFRESHED_NEIGHBOURS)
    assert VersionedDirectory(spark, output).latest() == str(refreshed_folder)


def test_refresh_skips_neighbour_lists_in_unaffected_communities(spark, tmp_path):
    cells = [
        (u, u // 3 * 100 + i, 1.0 + i * u % 4) for u in range(6) for i in range(10)
    ]
    publishing.publish_model(
        spark.createDataFrame(cells, RATING_COLUMNS), str(tmp_path)
    )
    change = create_small_df(
        spark, [(1, 0, 0, 5.0, False, FEED_START)], SCHEMAS["rating_changes"]
    )
    publishing.refresh_model(change, str(tmp_path))
    written = spark.read.parquet(
        f"{VersionedDirectory(spark, tmp_path).latest()}/neighbours/*"
    )
    recomputed = written.selectExpr("user_id", "previous_ids IS NOT NULL")
    assert_same_rows(recomputed, [(user, user < 3) for user in range(6)])


def test_similarity_refresh_is_incremental_and_idempotent(
    spark, built_dir, tmp_path, monkeypatch
):
    publishing.publish_similarities(
        inputs.load_latest_ratings(spark, built_dir), str(tmp_path)
    )
    changes = read_table(spark, built_dir, "rating_changes")
    similarities = Comparison.similarities
    computed = []

    def record_similarities(comparison):
        computed.append(similarities(comparison))
        return computed[-1]

    monkeypatch.setattr(Comparison, "similarities", record_similarities)
    for _ in range(2):
        pairs = publishing.refresh_similarities(changes, str(tmp_path))
        assert_matches_sql(pairs, built_dir, similarity_sql.REFRESHED_SIMILARITIES)
    assert len(VersionedDirectory(spark, tmp_path).versions()) == 2
    changed_users = {cell[0] for cell in read_cells(built_dir, "decided")}
    affected = [
        pair[:4]
        for pair in collect_rows(pairs)
        if not changed_users.isdisjoint(pair[:2])
    ]
    assert 0 < len(affected) < pairs.count()
    assert_same_rows(*computed, affected)


def test_late_changes_do_not_override_newer_deletes_or_updates(spark, tmp_path):
    cells = [
        (user, movie, 1.0 + movie * user % 4)
        for user in range(3)
        for movie in range(10)
    ]
    ratings = spark.createDataFrame(cells, RATING_COLUMNS)
    later = FEED_START + timedelta(days=5)
    newer = [(1, 0, 0, None, True, later), (2, 1, 1, 5.0, False, later)]
    older = [(i + 3, i, i, 0.5, False, FEED_START) for i in range(3)]
    feeds = [
        create_small_df(spark, rows, SCHEMAS["rating_changes"])
        for rows in (newer, older)
    ]

    def publish_and_refresh(publish, refresh, output: str) -> list[tuple]:
        publish(ratings, output)
        return [collect_rows(refresh(feed, output)) for feed in feeds][-1]

    neighbours, pairs, rebuilt = run_concurrently(
        spark,
        lambda: publish_and_refresh(
            publishing.publish_model, publishing.refresh_model, f"{tmp_path}/model"
        ),
        lambda: publish_and_refresh(
            publishing.publish_similarities,
            publishing.refresh_similarities,
            f"{tmp_path}/pairs",
        ),
        lambda: collect_rows(
            NeighbourModel.fit(apply_changes(ratings, stack(feeds))).neighbours()
        ),
    )
    assert_same_rows([row[:5] for row in neighbours], rebuilt)
    assert_same_rows([row[:4] for row in pairs], [(1, 2, rebuilt[0][3], 10)])


def test_merge_is_atomic_and_idempotent(spark, built_dir, tmp_path, monkeypatch):
    changes = read_table(spark, built_dir, "rating_changes")
    table = RatingTable(spark, str(tmp_path))
    table.seed(read_table(spark, built_dir, "ratings"))
    initial_rows = collect_rows(table.read())
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        _inject_failure_after_write(patch, str(tmp_path))
        table.merge(changes)
    assert_same_rows(table.read(), initial_rows)
    for _ in range(2):
        table.merge(changes)
        assert_matches_sql(table.read(), built_dir, ingestion_sql.MERGED_RATINGS)


def _inject_failure_after_write(patch, path_fragment: str) -> None:
    """Make a job fail after it writes a table whose path contains `path_fragment`."""
    write_table = versions.write_table

    def write_then_fail(df, path):
        stored = write_table(df, path)
        if path_fragment in path:
            raise RuntimeError("stopped for the test")
        return stored

    patch.setattr(versions, "write_table", write_then_fail)


def _assert_error_curve(
    lines: list[str], data_dir: str, k_values=range(10, 201, 10)
) -> None:
    curve = {
        k: rmse
        for k, _, rmse in collect_rows(run_sql(data_dir, evaluation_sql.ERROR_CURVE))
    }
    names, values = zip(*[line.split(": ") for line in lines])
    metrics = ("RMSE", "MAE")
    assert list(names) == [
        f"Validation {m} with {k} neighbours" for m in metrics for k in k_values
    ]
    rmse, mae = np.array(values, float).reshape(2, -1)
    assert rmse == pytest.approx([curve[k] for k in k_values])
    assert np.all((0 < mae) & (mae < rmse))


def _format_best_movie_lines(matrix: Matrix, fit: tuple) -> list[str]:
    return [
        f"The movie predicted for user_id {user}: for movie_id {movie}: "
        f"Predicted rating is {score:z.6f} "
        for user, movie, score in matrix.best(*fit)
    ]


def _write_text_file(path: Path, lines: list[str]) -> str:
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def _read_output_lines(folder: Path) -> list[str]:
    parts = sorted(folder.glob("part-*"))
    return [
        line for part in parts for line in part.read_text(encoding="utf-8").splitlines()
    ]
