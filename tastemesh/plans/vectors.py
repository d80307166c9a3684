"""Queries on stored factor vectors, and the individual steps of matrix factorisation."""

from pyspark.sql import DataFrame, SparkSession

from tastemesh.jobs import matrix_reports
from tastemesh.operators import factors
from tastemesh.operators.clustering import cluster_users
from tastemesh.operators.keyed import union_with_labels
from tastemesh.operators.ratings import filter_valid_ratings
from tastemesh.operators.replay import replay_requests
from tastemesh.operators.vector_index import approx_similar_vectors, approx_top_movies
from tastemesh.plans import inputs
from tastemesh.sources.tables import read_table
from tastemesh.sources.workspace import new_scratch_path

N_TASTE_CLUSTERS = 12


def initial_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deterministic initial factors for every rated movie."""
    return factors.explode_factors(
        factors.random_vectors(_read_distinct_rated_ids(spark, data_dir, "movie_id"))
    )


def factor_gram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each side's regularised Gram matrix, shared by all updates of the other side."""
    vectors_by_side = zip(("user", "movie"), inputs.vectors(spark, data_dir))
    grams = {
        side: factors.compute_regularised_gram(vectors)
        for side, vectors in vectors_by_side
    }
    return union_with_labels("side", grams)


def refit_user_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit every user's factors with the movie vectors fixed, so new users need no retraining."""
    fitted = factors.solve_factors(
        inputs.ratings(spark, data_dir), inputs.movie_vectors(spark, data_dir)
    )
    return factors.explode_factors(
        factors.lookup_vectors(
            _read_distinct_rated_ids(spark, data_dir, "user_id"), fitted
        )
    )


def refit_movie_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the factors of every rated or catalogued movie with the user vectors fixed."""
    fitted = factors.solve_factors(
        inputs.ratings(spark, data_dir), inputs.user_vectors(spark, data_dir)
    )
    catalogue_ids = read_table(spark, data_dir, "movies").select("movie_id")
    movie_ids = (
        _read_distinct_rated_ids(spark, data_dir, "movie_id")
        .union(catalogue_ids)
        .distinct()
    )
    return factors.explode_factors(factors.lookup_vectors(movie_ids, fitted))


def reconstruction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored vectors' reconstruction error over all cells and over rated cells."""
    ratings = inputs.ratings(spark, data_dir)
    return factors.reconstruction_report(ratings, *inputs.vectors(spark, data_dir))


def best_movie_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a report of each user's top predicted movie, and return each with its report line."""
    ratings = inputs.ratings(spark, data_dir)
    output = new_scratch_path(spark, "best-movies")
    return matrix_reports.report_best_movies(
        *inputs.vectors(spark, data_dir), ratings, output
    )


def request_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request from its user's point-in-time ratings, alongside a static baseline."""
    requests = read_table(spark, data_dir, "score_requests")
    changes = read_table(spark, data_dir, "rating_changes")
    movie_vectors = inputs.movie_vectors(spark, data_dir)
    return replay_requests(
        requests, inputs.ratings(spark, data_dir), changes, movie_vectors
    )


def approx_factor_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's approximate top five unseen movies without scoring the full catalogue."""
    seen = filter_valid_ratings(read_table(spark, data_dir, "ratings"))
    return approx_top_movies(*inputs.vectors(spark, data_dir), seen)


def approx_similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's five approximate nearest neighbours, using only the factor vectors."""
    return approx_similar_vectors(inputs.movie_vectors(spark, data_dir))


def user_taste_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into twelve clusters by vector similarity."""
    return cluster_users(inputs.user_vectors(spark, data_dir), N_TASTE_CLUSTERS)


def _read_distinct_rated_ids(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    return (
        filter_valid_ratings(read_table(spark, data_dir, "ratings"))
        .select(key)
        .distinct()
    )
