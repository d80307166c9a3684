"""Queries that compute rating similarities and nearest neighbours."""

from pyspark.sql import DataFrame, SparkSession

from tastemesh.jobs import publishing
from tastemesh.operators.graph import (
    find_connected_components,
    compute_degrees,
    find_mutual_edges,
)
from tastemesh.operators.histories import build_means_and_histories
from tastemesh.operators.neighbours import NeighbourModel
from tastemesh.operators.profiling import compute_overlap_histogram
from tastemesh.operators.ratings import get_rated_pairs, transpose_ratings
from tastemesh.operators.similarity import (
    Comparison,
    count_overlaps,
    explode_neighbour_lists,
    similarity_to_user,
)
from tastemesh.operators.titles import attach_titles
from tastemesh.plans import inputs
from tastemesh.sources.tables import read_table
from tastemesh.sources.workspace import checkpoint, new_scratch_path

CLOSE_NEIGHBOURS = 10
MISS_RATE = 0.05


def co_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both users' ratings of each co-rated movie, for every eligible user pair."""
    return Comparison.of(inputs.load_latest_ratings(spark, data_dir)).co_ratings()


def user_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cosine similarity and overlap for user pairs with at least ten co-rated movies."""
    return Comparison.of(inputs.load_latest_ratings(spark, data_dir)).similarities()


def user_pair_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of all user pairs by overlap, showing how few are eligible neighbours."""
    rated_pairs = checkpoint(get_rated_pairs(read_table(spark, data_dir, "ratings")))
    return compute_overlap_histogram(rated_pairs, count_overlaps(rated_pairs))


def similarity_to_chosen_user(
    spark: SparkSession, data_dir: str, user_id: int = 3
) -> DataFrame:
    """Compute one user's similarity to every other user, with no minimum overlap."""
    return similarity_to_user(inputs.ratings(spark, data_dir), user_id)


def user_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's 200 nearest neighbours among users with at least ten co-rated movies."""
    return NeighbourModel.fit(inputs.load_latest_ratings(spark, data_dir)).neighbours()


def approx_user_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``user_neighbours`` by searching a random sample of each user's movies."""
    _, histories = build_means_and_histories(
        inputs.load_latest_ratings(spark, data_dir)
    )
    neighbours = explode_neighbour_lists(
        Comparison(histories, miss_rate=MISS_RATE).neighbour_lists()
    )
    return neighbours.select(
        "user_id", "neighbour_id", "rank", "similarity", "n_shared"
    )


def movie_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each movie's 200 nearest neighbours among movies with at least ten shared raters."""
    model = NeighbourModel.fit(
        transpose_ratings(inputs.load_latest_ratings(spark, data_dir))
    )
    column_mapping = {"user_id": "movie_id", "neighbour_id": "similar_movie_id"}
    similar_movies = model.neighbours().withColumnsRenamed(column_mapping)
    return attach_titles(
        similar_movies, inputs.load_latest_titles(spark, data_dir), "similar_movie_id"
    )


def neighbour_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's degrees in the neighbour graph to identify isolated users and hubs."""
    means, histories = build_means_and_histories(
        inputs.load_latest_ratings(spark, data_dir)
    )
    return compute_degrees(
        means.select("user_id"), Comparison(histories).similarities()
    )


def taste_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users by connected component of the mutual k-nearest-neighbour graph."""
    model = NeighbourModel.fit(
        inputs.load_latest_ratings(spark, data_dir), k=CLOSE_NEIGHBOURS
    )
    return find_connected_components(
        model.means.select("user_id"), find_mutual_edges(model.neighbours())
    )


def neighbour_model_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the neighbour model, and summarise its stored tables for each user."""
    ratings = inputs.load_latest_ratings(spark, data_dir)
    model = publishing.publish_model(
        ratings, new_scratch_path(spark, "neighbour-model")
    )
    summaries = model.lists.selectExpr(
        "user_id",
        "size(neighbour_ids) AS n_neighbours",
        "neighbour_ids[0] AS best_neighbour_id",
        "similarities[0] AS best_similarity",
        "element_at(similarities, -1) AS weakest_similarity",
    )
    return model.means.join(summaries, "user_id", "left").fillna({"n_neighbours": 0})


def refresh_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the similarities, then recompute only the pairs affected by the change feed."""
    ratings = inputs.load_latest_ratings(spark, data_dir)
    output_path = new_scratch_path(spark, "similarities")
    publishing.publish_similarities(ratings, output_path)
    changes = read_table(spark, data_dir, "rating_changes")
    return publishing.refresh_similarities(changes, output_path)


def refresh_neighbour_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the model, then recompute only the neighbour lists the change feed can affect."""
    output_path = new_scratch_path(spark, "neighbour-model")
    publishing.publish_model(inputs.load_latest_ratings(spark, data_dir), output_path)
    return publishing.refresh_model(
        read_table(spark, data_dir, "rating_changes"), output_path
    )
