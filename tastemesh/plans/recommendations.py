"""Queries that serve predictions and recommendations from the neighbour model."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemesh.jobs.neighbour_reports import recommend_from_files, write_title_report
from tastemesh.operators.hybrid import recommend_hybrid
from tastemesh.operators.keyed import stack, union_with_labels
from tastemesh.operators.lists import (
    explain_recommendations,
    compute_movie_exposure,
    fill_with_popular,
    diff_recommendations,
)
from tastemesh.operators.neighbours import NeighbourModel
from tastemesh.operators.ratings import PAIR_KEY, apply_changes, has_ids
from tastemesh.operators.titles import attach_titles
from tastemesh.operators.tuning import select_best_k, compute_error_curve
from tastemesh.parallel import run_concurrently
from tastemesh.plans import inputs
from tastemesh.sources.tables import read_table, get_table_path
from tastemesh.sources.workspace import checkpoint, new_scratch_path

_RECOMMENDATION_COLUMNS = ["user_id", "rank", "movie_id", "score"]


def neighbour_recommender_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five movies per user, with titles, from the raw ratings and movies files."""
    paths = get_table_path(data_dir, "rating_lines"), get_table_path(
        data_dir, "movie_lines"
    )
    return recommend_from_files(
        spark, *paths, new_scratch_path(spark, "recommendations")
    )


def predict_requested_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's predicted rating and the number of contributing neighbours."""
    requests = read_table(spark, data_dir, "score_requests").filter(has_ids())
    model = _fit_neighbour_model(
        spark, data_dir, inputs.load_requesting_users(spark, data_dir)
    )
    return model.predict(requests.select("request_id", *PAIR_KEY).distinct()).drop(
        "weight"
    )


def candidate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score, weight and support of every movie rated by a user's neighbours."""
    return _fit_neighbour_model(spark, data_dir).candidate_scores()


def unseen_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top five titles, excluding movies they have already rated."""
    recommendations = _fit_neighbour_model(spark, data_dir).recommend(unseen=True)
    return attach_titles(
        recommendations.drop("weight"), inputs.load_latest_titles(spark, data_dir)
    )


def recommendations_for_requesters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five titles per requesting user, computing neighbours for those users only."""
    recommendations = _fit_neighbour_model(
        spark, data_dir, inputs.load_requesting_users(spark, data_dir)
    ).recommend()
    return attach_titles(
        recommendations.select(_RECOMMENDATION_COLUMNS),
        inputs.load_latest_titles(spark, data_dir),
    )


def recommendations_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unseen movies per user, filling any shortfall with popular movies."""
    ratings = inputs.load_latest_ratings(spark, data_dir)
    recommendations = checkpoint(NeighbourModel.fit(ratings).recommend(unseen=True))
    users = stack(
        [read_table(spark, data_dir, name) for name in ("ratings", "score_requests")]
    )
    fallback = fill_with_popular(
        users.select("user_id").dropna(), recommendations, ratings
    )
    combined = union_with_labels(
        "source", {"neighbours": recommendations, "popular": fallback}
    )
    return combined.select(*_RECOMMENDATION_COLUMNS, "source")


def recommendation_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three neighbours who contribute most to each recommendation's score."""
    model = _fit_neighbour_model(spark, data_dir)
    return explain_recommendations(model, model.recommend())


def recommendation_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a text report with one line of five titles per user, and read it back."""
    recommendations = attach_titles(
        _fit_neighbour_model(spark, data_dir).recommend(),
        inputs.load_latest_titles(spark, data_dir),
    )
    return write_title_report(recommendations, new_scratch_path(spark, "title-report"))


def tuned_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend movies using the neighbourhood size with the lowest validation error."""
    train, validation = inputs.load_file_split(spark, data_dir)
    model = NeighbourModel.fit(train)
    k = select_best_k(compute_error_curve(model, validation))
    return (
        model.nearest(k)
        .recommend()
        .select(*_RECOMMENDATION_COLUMNS, F.lit(k).alias("k"))
    )


def hybrid_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the neighbour model's unseen candidate movies using the stored factor vectors."""
    user_vectors, movie_vectors = inputs.vectors(spark, data_dir)
    return recommend_hybrid(
        _fit_neighbour_model(spark, data_dir, user_vectors.select("user_id")),
        user_vectors,
        movie_vectors,
    )


def recommendation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recommendations added and removed by applying the change feed."""
    before = inputs.load_latest_ratings(spark, data_dir)
    after = checkpoint(
        apply_changes(before, read_table(spark, data_dir, "rating_changes"))
    )

    def recommend(ratings: DataFrame) -> DataFrame:
        return checkpoint(NeighbourModel.fit(ratings).recommend())

    return diff_recommendations(
        *run_concurrently(spark, partial(recommend, before), partial(recommend, after))
    )


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each rated movie is recommended, if at all, and how often with low support."""
    ratings = inputs.load_latest_ratings(spark, data_dir)
    return compute_movie_exposure(NeighbourModel.fit(ratings).recommend(), ratings)


def _fit_neighbour_model(
    spark: SparkSession, data_dir: str, users: DataFrame | None = None
) -> NeighbourModel:
    return NeighbourModel.fit(inputs.load_latest_ratings(spark, data_dir), users=users)
