"""Tests for individual operators and array helpers against brute-force references."""

import random
from datetime import timedelta

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra import numpy as numpy_st

from tastemesh.functions import arrays
from tastemesh.jobs.reports import with_best_movie_line
from tastemesh.operators import retrieval
from tastemesh.operators.feedback import join_first_feedback
from tastemesh.operators.graph import find_connected_components
from tastemesh.operators.lists import fill_with_popular
from tastemesh.operators.retrieval import best_movies, top_movies
from tastemesh.sources.tables import SCHEMAS, create_small_df
from tests.support.compare import assert_same_rows
from tests.support.dense import Matrix
from tests.support.tables import START

RATINGS_SCHEMA = "user_id long, movie_id long, rating double"
SPARSE_MATRICES = numpy_st.arrays(
    float,
    st.tuples(st.integers(1, 7), st.just(6)),
    elements=st.sampled_from([0, 0, 1, -2, 3.5]),
)


def create_vector_dfs(spark, x, y):
    return [
        create_small_df(spark, enumerate(np.asarray(rows).tolist()), SCHEMAS[name])
        for name, rows in (("user_vectors", x), ("movie_vectors", y))
    ]


@settings(deadline=None, database=None)
@given(SPARSE_MATRICES, SPARSE_MATRICES, st.integers(1, 60))
def test_sparse_product_matches_dense_for_any_chunk_size(left, right, chunk_size):
    entries = [(*matrix.nonzero(), matrix[matrix != 0]) for matrix in (left, right)]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(arrays, "STEP_ELEMENTS", chunk_size)
        chunks = list(arrays.iter_product_terms(*entries, len(left), len(right)))
    product = np.vstack([terms.total(terms.left * terms.right) for terms in chunks])
    assert np.array_equal(product, left @ right.T)


@settings(deadline=None, database=None)
@given(SPARSE_MATRICES, st.integers(1, 8))
def test_top_n_indices_ignores_differences_beyond_nine_decimals(scores, n):
    perturbed = scores + np.arange(scores.shape[1]) * 1e-12
    expected = [
        (row, column)
        for row, values in enumerate(scores)
        for column in sorted(values.nonzero()[0], key=(-values).take)[:n]
    ]
    assert list(zip(*arrays.top_n_indices(perturbed, scores != 0, n))) == expected


@pytest.mark.parametrize("shard_size", [100_000, 300])
def test_pruned_search_is_exact(spark, configure, shard_size):
    configure({"spark.tastemesh.tile_vectors": shard_size})
    rng = np.random.default_rng(0)
    x = rng.integers(-2, 3, (150, 3)) * rng.choice([1, 1e-11], (150, 1))
    y = np.round(rng.normal(size=(1_000, 3)) * rng.lognormal(size=(1_000, 1)))
    high_scoring = np.argsort(-x @ y.T)[:, :12:2]
    cells = [
        (user, movie, 4.0)
        for user, row in enumerate(high_scoring.tolist())
        for movie in row
    ]
    matrix = Matrix.of(cells, range(150), range(1_000))
    rated = create_small_df(spark, cells, RATINGS_SCHEMA)
    assert_same_rows(
        top_movies(*create_vector_dfs(spark, x, y), rated), matrix.top_unseen(x, y)
    )
    assert_same_rows(
        best_movies(*create_vector_dfs(spark, x, y), rated), matrix.best(x, y)
    )


def test_users_resolved_by_largest_norm_vectors_skip_other_shards(
    spark, configure, monkeypatch
):
    configure({"spark.tastemesh.tile_vectors": 800})
    rng = np.random.default_rng(0)
    user_counts = []
    search_blocks = retrieval.search_blocks

    def record_search(users, *args, **kwargs):
        user_counts.append(users.count())
        return search_blocks(users, *args, **kwargs)

    monkeypatch.setattr(retrieval, "search_blocks", record_search)
    x = rng.normal(size=(200, 15)) * rng.choice([1, 0], (200, 1))
    y = rng.normal(size=(4_000, 15)) * rng.lognormal(sigma=1.5, size=(4_000, 1))
    cells = [
        (user, int(movie), 4.0) for user, movie in enumerate((x @ y.T).argmax(axis=1))
    ]
    matrix = Matrix.of(cells, range(200), range(4_000))
    rated = create_small_df(spark, cells, RATINGS_SCHEMA)
    assert_same_rows(
        top_movies(*create_vector_dfs(spark, x, y), rated), matrix.top_unseen(x, y)
    )
    assert sum(user_counts) < 1.2 * len(x)


def test_rated_movies_are_penalised_but_not_excluded(spark):
    scores = [[5.5, 0.2], [2.0, 3.0], [0.0, 0.0], [1.0, 0.5]]
    rated = create_small_df(
        spark, [(0, 0, 3.0), (1, 0, 3.0), (1, 1, 0.5), (3, 0, 0.49)], RATINGS_SCHEMA
    )
    recs = best_movies(*create_vector_dfs(spark, scores, np.eye(2)), rated)
    assert_same_rows(recs, [(0, 0, 5.5), (1, 1, 3.0), (2, 0, 0.0), (3, 0, 1.0)])


def test_report_formats_negative_zero_without_sign(spark):
    recs = create_small_df(
        spark, [(1, 2, -1e-9), (1, 2, -0.25)], RATINGS_SCHEMA.replace("rating", "score")
    )
    scores = [row.line.split()[-1] for row in with_best_movie_line(recs).collect()]
    assert scores == ["0.000000", "-0.250000"]


def test_connected_components_handle_long_chains_and_stars_across_partitions(
    spark, configure
):
    configure({"spark.tastemesh.tile_rows": 500})
    edges = [(i, i + 1) for i in range(2_000)] + [
        (3_000, i) for i in range(2_001, 3_000)
    ]
    users = spark.range(3_002).toDF("user_id")
    components = find_connected_components(
        users, create_small_df(spark, edges, "user_a long, user_b long")
    )
    component_sizes = components.groupBy("group_id", "group_size").count()
    assert_same_rows(
        component_sizes, [(0, 2_001, 2_001), (2_001, 1_000, 1_000), (3_001, 1, 1)]
    )


def test_popularity_fallback_skips_rated_and_recommended_movies_and_may_underfill(
    spark,
):
    cells = [(user, movie, 3.0) for user in range(1, 9) for movie in range(user)]
    recs = create_small_df(spark, [(1, 2), (1, 7)], "user_id long, movie_id long")
    users = spark.range(1).toDF("user_id")
    filled = fill_with_popular(
        users, recs, create_small_df(spark, cells, RATINGS_SCHEMA)
    )
    expected = [(1, 3, 1), (1, 4, 3), (1, 5, 4)]
    for user in (0, *range(2, 9)):
        expected += [
            (user, *ranked_movie) for ranked_movie in enumerate(range(user, 8)[:5], 1)
        ]
    assert_same_rows(filled, expected)


def test_feedback_join_on_single_hot_key(spark):
    rng = random.Random(2)
    request_times, rating_times = (
        [60 * rng.randrange(600) for _ in range(n)] for n in (300, 40)
    )
    requests = [
        (i, 1, 1, START + timedelta(seconds=t)) for i, t in enumerate(request_times)
    ]
    changes = [
        (i, 1, 1, 3.0, False, START + timedelta(seconds=t))
        for i, t in enumerate(rating_times)
    ]
    matched = join_first_feedback(
        create_small_df(spark, requests, SCHEMAS["score_requests"]),
        create_small_df(spark, changes, SCHEMAS["rating_changes"]),
        within_seconds=1_800,
    )
    expected = []
    for request_id, start in enumerate(request_times):
        delays = [
            (t - start, i)
            for i, t in enumerate(rating_times)
            if 0 <= t - start <= 1_800
        ]
        expected.append((request_id, *min(delays, default=(None, None))))
    assert_same_rows(
        matched.select("request_id", "delay_seconds", "change_id"), expected
    )
