"""Tests for the neighbour model on small datasets with hand-computed expected values."""

import pytest

from tastemesh.operators.hybrid import recommend_hybrid
from tastemesh.operators.metrics import compute_error_metrics
from tastemesh.operators.neighbours import NeighbourModel
from tastemesh.operators.ratings import holdout_split
from tastemesh.operators.similarity import Comparison, similarity_to_user
from tastemesh.sources.tables import SCHEMAS, create_small_df
from tests.support.compare import assert_same_rows, collect_rows

HISTORIES = {1: [4, 3], 2: [4, 3, 5], 3: [3, 4, 1, 2], 4: [5]}


def create_ratings_df(spark, rows):
    return create_small_df(spark, rows, "user_id long, movie_id long, rating double")


def histories_to_ratings_df(spark, histories: dict):
    rows = [
        (user, *entry)
        for user, history in histories.items()
        for entry in enumerate(history, 1)
    ]
    return create_ratings_df(spark, rows)


@pytest.fixture(scope="module")
def model(spark):
    return NeighbourModel.fit(histories_to_ratings_df(spark, HISTORIES), min_overlap=2)


def test_norms_use_only_co_rated_movies(spark):
    pairs = Comparison.of(
        histories_to_ratings_df(spark, HISTORIES), min_overlap=2
    ).similarities()
    assert_same_rows(
        pairs, [(1, 2, 1.0, 2), (1, 3, 0.96, 2), (2, 3, 0.804315, 3)], 1e-6
    )


def test_min_overlap_of_one_accepts_single_co_rated_movie(spark):
    pairs = Comparison.of(
        histories_to_ratings_df(spark, HISTORIES), min_overlap=1
    ).similarities()
    assert_same_rows(
        pairs.filter("user_b = 4"), [(user, 4, 1.0, 1) for user in (1, 2, 3)]
    )


def test_user_without_ratings_has_no_similar_users(spark):
    assert similarity_to_user(histories_to_ratings_df(spark, HISTORIES), 9).isEmpty()


def test_predictions_and_fallbacks(spark, model):
    held_out = create_ratings_df(
        spark, [(1, 3, 4.0), (1, 4, 3.0), (4, 2, 4.0), (9, 1, 2.0)]
    )
    predictions = model.predict_by_size(held_out, [1, 2])
    by_size = {
        (1, 3): (4.5, 3.275510),
        (1, 4): (3.5, 3.0),
        (4, 2): (5.0, 5.0),
        (9, 1): (0.0, 0.0),
    }
    expected = [
        (*pair, *entry) for pair, row in by_size.items() for entry in enumerate(row, 1)
    ]
    assert_same_rows(
        predictions.select("user_id", "movie_id", "k", "prediction"), expected, 1e-6
    )
    expected_metrics = [(1, 4, 1.172604, 1.0), (2, 4, 1.175254, 0.931122)]
    assert_same_rows(compute_error_metrics(predictions, "k"), expected_metrics, 1e-6)


def test_predict_by_size_rejects_size_larger_than_model_k(spark, model):
    with pytest.raises(ValueError):
        model.nearest(1).predict_by_size(create_ratings_df(spark, []), [2])


def test_recommendations_include_seen_movies_unless_unseen_is_set(model):
    def select_first_user(recommendations):
        return recommendations.filter("user_id = 1").select("rank", "movie_id", "score")

    expected_all = [(1, 1, 3.510204), (2, 2, 3.489796), (3, 3, 3.040816), (4, 4, 2.0)]
    assert_same_rows(select_first_user(model.recommend()), expected_all, 1e-6)
    expected_unseen = [(1, 3, 3.040816), (2, 4, 2.0)]
    assert_same_rows(
        select_first_user(model.recommend(unseen=True)), expected_unseen, 1e-6
    )


def test_default_min_overlap_is_ten(spark):
    ratings = histories_to_ratings_df(spark, {1: [3] * 12, 2: [3] * 10, 3: [3] * 9})
    extra = create_ratings_df(spark, [(3, movie, 3.0) for movie in (50, 51)])
    assert_same_rows(
        Comparison.of(ratings.union(extra)).similarities(), [(1, 2, 1.0, 10)]
    )


def test_neighbour_ties_are_broken_by_ascending_id(spark):
    ratings = histories_to_ratings_df(spark, dict.fromkeys(range(202), range(1, 11)))
    neighbours = dict(
        collect_rows(
            NeighbourModel.fit(ratings).lists.select("user_id", "neighbour_ids")
        )
    )
    assert neighbours == {
        user: [i for i in range(202) if i != user][:200] for user in range(202)
    }


def test_zero_weight_neighbour_counts_as_rater_but_contributes_no_score(spark):
    model = NeighbourModel.fit(
        histories_to_ratings_df(spark, {1: [4, 2], 2: [0, 0, 5]}), min_overlap=2
    )
    prediction = model.predict(create_ratings_df(spark, [(1, 3, 0.0)]))
    assert_same_rows(
        prediction.select("prediction", "weight", "n_raters"), [(3.0, 0.0, 1)]
    )
    assert model.candidate_scores().isEmpty()
    users = create_small_df(spark, [(1, [2.0])], SCHEMAS["user_vectors"])
    movies = create_small_df(spark, [(1, [9.0]), (3, [0.5])], SCHEMAS["movie_vectors"])
    assert_same_rows(recommend_hybrid(model, users, movies), [(1, 1, 3, 1.0, 1)])


def test_holdout_split_is_independent_of_partitioning(spark):
    ratings = create_ratings_df(spark, [(1, 1, 3.0), (1, 2, 3.0)])
    for df in (ratings, ratings.repartition(5)):
        assert [collect_rows(split) for split in holdout_split(df)] == [
            [(1, 2, 3.0)],
            [(1, 1, 3.0)],
        ]
