"""Queries that train a matrix factorisation model."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemesh.functions.columns import is_rated
from tastemesh.jobs import matrix_reports, training
from tastemesh.operators.als import ALSFit, fit_als, fit_als_models
from tastemesh.operators.attribution import recommend_with_reasons
from tastemesh.operators.factors import union_factors, explode_factors
from tastemesh.operators.losses import AllCells
from tastemesh.operators.metrics import get_relevant_pairs, compute_ranking_metrics
from tastemesh.operators.rating_models import predict_ratings, recommend_implicit
from tastemesh.operators.ratings import PAIR_KEY, apply_changes, is_training
from tastemesh.operators.retrieval import score_all_pairs, best_movies, top_movies
from tastemesh.operators.titles import attach_titles, filter_referenced_titles
from tastemesh.parallel import run_concurrently
from tastemesh.plans import inputs
from tastemesh.sources.tables import read_table, create_small_df, get_table_path
from tastemesh.sources.workspace import checkpoint, new_scratch_path

GRID_RANKS = (5, 15, 25)
GRID_REGULARISATIONS = (0.001, 0.1)
FIRST_RUN_ITERATIONS = 4


def als_recommender_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend one movie, with its predicted rating, for each line of the matrix file."""
    path = get_table_path(data_dir, "matrix_lines")
    return matrix_reports.recommend_from_matrix(
        spark, path, new_scratch_path(spark, "best-movies")
    )


def als_training_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the per-iteration training error on the matrix file and the mean across iterations."""
    path = get_table_path(data_dir, "matrix_lines")
    return matrix_reports.report_training(
        spark, path, new_scratch_path(spark, "training-report")
    )


def ratings_to_als_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the panel ratings to a matrix file and recommend each panel member's top movie."""
    panel_ratings = inputs.load_latest_ratings(spark, data_dir, "panel_ratings")
    return matrix_reports.recommend_through_matrix(
        panel_ratings, new_scratch_path(spark, "panel")
    )


def als_score_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the value of every cell in the matrix file."""
    ratings = inputs.load_matrix_ratings(spark, data_dir)
    model = fit_als(ratings)
    return score_all_pairs(
        model.users(), model.movies(), ratings.filter(is_rated(F.col("rating")))
    )


def als_until_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the matrix file until convergence and return the per-iteration training error."""
    _, curve = training.train_until_converged(
        inputs.load_matrix_ratings(spark, data_dir)
    )
    return curve


def als_fit_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ALS on the full rating log and return the user and movie factors."""
    model = fit_als(inputs.load_latest_ratings(spark, data_dir))
    return explode_factors(union_factors(model.users(), model.movies()))


def als_resume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop training part-way, resume from the saved state and return the training curve."""
    ratings = inputs.load_latest_ratings(spark, data_dir)
    output_path = new_scratch_path(spark, "training")
    training.train_resumably(ratings, output_path, stop_after=FIRST_RUN_ITERATIONS)
    return training.train_resumably(ratings, output_path)


def als_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed and return movie factors briefly retrained from the stored factors."""
    changes = read_table(spark, data_dir, "rating_changes")
    ratings = checkpoint(apply_changes(inputs.ratings(spark, data_dir), changes))
    stored_factors = inputs.movie_vectors(spark, data_dir)
    return explode_factors(
        training.retrain(ratings, stored_factors, new_scratch_path(spark, "factors"))
    )


def als_unseen_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unrated titles per user from an ALS model fitted on the full rating log."""
    ratings = inputs.load_latest_ratings(spark, data_dir)
    model = fit_als(ratings)
    recommendations = top_movies(model.users(), model.movies(), ratings)
    return attach_titles(recommendations, inputs.load_latest_titles(spark, data_dir))


def als_explanation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each of a user's five recommendations with their top three contributing ratings."""
    reasons = checkpoint(
        recommend_with_reasons(inputs.load_latest_ratings(spark, data_dir))
    )
    titles = checkpoint(inputs.load_latest_titles(spark, data_dir))
    reason_titles, recommended_titles = (
        filter_referenced_titles(reasons, titles, key)
        for key in ("reason_movie_id", "movie_id")
    )
    reasons = attach_titles(reasons, reason_titles, "reason_movie_id")
    reasons = attach_titles(
        reasons.withColumnRenamed("title", "reason_title"), recommended_titles
    )
    recommendation_cols = "user_id", "rank", "reason_no", "movie_id", "title", "score"
    return reasons.select(
        *recommendation_cols,
        "reason_movie_id",
        "reason_title",
        "rating",
        "contribution"
    )


def als_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ALS precision@5 for unseen movies, using the neighbour model's validation split."""
    train, validation = inputs.split(spark, data_dir)
    model = fit_als(train)
    eval_users = model.users().join(
        get_relevant_pairs(validation).select("user_id").distinct(), "user_id"
    )
    recommendations = top_movies(eval_users, model.movies(), train)
    return compute_ranking_metrics(recommendations, validation).drop("recall_at_5")


def als_parameter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report training RMSE and top-1 validation hits for each rank and regularisation value."""
    train, validation = inputs.split(spark, data_dir, "panel_ratings")
    losses = [
        AllCells(rank, reg) for rank in GRID_RANKS for reg in GRID_REGULARISATIONS
    ]

    def evaluate(model: ALSFit) -> tuple:
        hits = best_movies(model.users(), model.movies(), train).join(
            validation, PAIR_KEY, "left_semi"
        )
        return model.loss.rank, model.loss.reg, model.error.rmse, hits.count()

    rows = run_concurrently(
        spark, *[partial(evaluate, model) for model in fit_als_models(train, losses)]
    )
    return create_small_df(
        spark, rows, "n_factors int, reg double, train_rmse double, n_hits long"
    )


def rated_cells_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each validation rating with a factorisation fitted on observed ratings only."""
    return predict_ratings(*inputs.split(spark, data_dir))


def implicit_feedback_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the five movies that each panel member is most likely to rate next."""
    panel_ratings = inputs.ratings(spark, data_dir, "panel_ratings")
    return recommend_implicit(
        checkpoint(panel_ratings.filter(is_rated(F.col("rating")) & is_training()))
    )
