"""Query tests on small tables with hand-computed expected results."""

import hashlib
from datetime import UTC, datetime
from itertools import count, islice
from math import nan, sqrt

import pytest

from tastemesh.plans import profiling, recommendations, similarity
from tests.support.compare import assert_same_rows
from tests.support.tables import FEED_START, START, write_data_dir

JULY = datetime(2024, 7, 1, tzinfo=UTC)
AUGUST = datetime(2024, 8, 31, 23, tzinfo=UTC)

# Two rating vectors for the same ten movies. Cosine similarity is 0.8 raw and -1 mean-centred.
BASE_RATINGS = [4.0] * 5 + [2.0] * 5
OPPOSITE_RATINGS = BASE_RATINGS[::-1]


def find_movies_in_split_bucket(bucket: int, *users: int):
    """Yield movies that hash to ``bucket`` for every given user (0 is train, 9 is held out)."""
    for movie in count():
        hashes = (
            hashlib.md5(f"42:{user}:{movie}".encode()).hexdigest()[:8] for user in users
        )
        if all(int(value, 16) % 10 == bucket for value in hashes):
            yield movie


SHARED_MOVIES = list(islice(find_movies_in_split_bucket(0, 1, 2), 10))
LOW_RATED_MOVIE = next(
    movie
    for movie in find_movies_in_split_bucket(0, 2, 3)
    if movie not in SHARED_MOVIES
)
USER_2_TRAIN_MOVIES = set(islice(find_movies_in_split_bucket(0, 2), 9_000))
HELD_OUT_MOVIE = next(
    movie
    for movie in find_movies_in_split_bucket(9, 1, 3, 4)
    if movie in USER_2_TRAIN_MOVIES
)


@pytest.fixture(scope="module")
def split_dir(spark, tmp_path_factory):
    """Write a dataset with a known train/held-out split.

    Users 1 and 2 are neighbours with mean rating 3, user 3 has mean 2, and user 4 is cold-start.
    Held-out predictions for users 1, 3 and 4 are 3 + (5 - 3), 2 and 0, with errors 0.5, -2 and -2.
    """
    train = [(1, *pair) for pair in zip(SHARED_MOVIES, BASE_RATINGS)] + [
        (2, *pair) for pair in zip(SHARED_MOVIES, OPPOSITE_RATINGS)
    ]
    train += [
        (2, HELD_OUT_MOVIE, 5.0),
        (2, LOW_RATED_MOVIE, 1.0),
        (3, LOW_RATED_MOVIE, 2.0),
    ]
    held_out = [
        (1, HELD_OUT_MOVIE, 4.5, JULY),
        (3, HELD_OUT_MOVIE, 4.0, AUGUST),
        (4, HELD_OUT_MOVIE, 2.0, AUGUST),
    ]
    rating_log = [(*row, START, START) for row in train] + [
        (*row, AUGUST) for row in held_out
    ]
    lines = [
        (line_no, ",".join(map(str, row[:3]))) for line_no, row in enumerate(rating_log)
    ]
    return write_data_dir(
        tmp_path_factory.mktemp("split"), ratings=rating_log, rating_lines=lines
    )


@pytest.fixture(scope="module")
def lists_dir(spark, tmp_path_factory):
    """Write a dataset with known recommendations.

    Users 1, 2 and 3 get [11, 12, 1, 2, 3], [12, 1, 2, 3, 4] and [11, 1, 2, 3, 4] respectively.
    """
    ratings_by_user = {1: BASE_RATINGS, 2: OPPOSITE_RATINGS, 3: BASE_RATINGS}
    ratings = [
        (user, *pair)
        for user, values in ratings_by_user.items()
        for pair in enumerate(values, 1)
    ]
    ratings += [(2, 11, 5.0), (3, 12, 4.5), (4, 13, 3.0)]
    return write_data_dir(
        tmp_path_factory.mktemp("lists"),
        ratings=[(*row, START, START) for row in ratings],
        rating_changes=[(1, 2, 11, None, True, FEED_START)],
    )


EXPECTED_HOLDOUT_METRICS = (3, sqrt(8.25 / 3), 1.5)
EXPECTED_ROWS_BY_QUERY = {
    similarity.user_pair_census: [(0, 3), (10, 3)],
    recommendations.recommendation_changes: [
        (1, 11, "removed", 1),
        (1, 4, "added", 5),
        (3, 11, "removed", 1),
        (3, 5, "added", 5),
    ],
    recommendations.recommendation_exposure: [
        *[(movie, 3, 3, 0, 3, 0) for movie in (1, 2, 3)],
        (4, 3, 2, 0, 2, 0),
        *[(movie, 3, 0, 0, 0, 0) for movie in range(5, 11)],
        (11, 1, 2, 2, 0, 2),
        (12, 1, 2, 1, 0, 2),
        (13, 1, 0, 0, 0, 0),
    ],
}


@pytest.mark.parametrize("query", EXPECTED_ROWS_BY_QUERY)
def test_query_results_for_three_neighbours(result, lists_dir, query):
    assert_same_rows(result(query, lists_dir), EXPECTED_ROWS_BY_QUERY[query])


def test_recommendation_explanations_for_single_user(spark, lists_dir):
    expected = [(1, 1, 1, 11, 2, 0.8, 5.0, 5.0), (1, 2, 1, 12, 3, 1.0, 4.5, 4.5)]
    for rank, movie in enumerate((1, 2, 3), 3):
        expected.append((1, rank, 1, movie, 3, 1.0, 4.0, 4 / 1.8))
        expected.append((1, rank, 2, movie, 2, 0.8, 2.0, 1.6 / 1.8))
    explanations_df = recommendations.recommendation_explanations(spark, lists_dir)
    assert_same_rows(explanations_df.filter("user_id = 1"), expected)


def test_counts_and_quality_audit_with_invalid_rows(spark, tmp_path):
    # The data quality issues are synthetic.
    ratings = [
        (1, 1, 4.0),
        (1, 1, 4.0),
        (1, 2, 0.0),
        (2, 9, 5.5),
        (3, 1, nan),
        (None, 1, 3.0),
    ]
    rating_log = [(*row, START, START) for row in ratings] + [
        (4, None, None, None, START)
    ] * 2
    movies = [
        (1, 1, "One", None),
        (2, 1, "  ", None),
        (3, 2, None, None),
        (4, 3, "Three", None),
    ]
    data_dir = write_data_dir(tmp_path, ratings=rating_log, movies=movies)
    assert_same_rows(
        profiling.dataset_counts(spark, data_dir), [(8, 3, 2, 3, 4, 3, 0.5)]
    )
    assert_same_rows(
        profiling.ratings_quality_audit(spark, data_dir),
        [
            ("null_user", 1, 1 / 8),
            ("null_movie", 2, 2 / 8),
            ("null_time", 2, 2 / 8),
            ("unusable_rating", 3, 3 / 8),
            ("off_scale", 2, 2 / 8),
            ("unknown_movie", 1, 1 / 8),
            ("repeated_pair", 1, 1 / 8),
            ("repeated_movie", 1, 1 / 4),
            ("missing_title", 2, 2 / 4),
        ],
    )
