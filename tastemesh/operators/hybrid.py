"""Hybrid recommender: neighbours generate unseen candidates, and factor vectors rank them."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.operators.histories import unpack_histories
from tastemesh.operators.keyed import lookup_join, top_per_key
from tastemesh.operators.neighbours import NeighbourModel
from tastemesh.operators.prolific import any_prolific, get_heavy_user_ratings
from tastemesh.operators.ratings import PAIR_KEY
from tastemesh.operators.retrieval import split_oversized_blocks, search_blocks
from tastemesh.settings import TOP_N
from tastemesh.sources.workspace import checkpoint


def recommend_hybrid(
    model: NeighbourModel, users: DataFrame, movies: DataFrame, n: int = TOP_N
) -> DataFrame:
    """Return the top ``n`` candidates by dot product as (user_id, rank, movie_id, score, support).

    A movie is a candidate if the user has not rated it and ``support`` neighbours have, regardless
    of their similarity. Candidates missing a user or movie vector are dropped.
    """
    regular_user_model = replace(model, histories=model.histories.filter("whole"))
    recommendations = regular_user_model.rank_by_vectors(users, movies, model.seen(), n)
    if any_prolific(model.histories):
        candidates = _search_heavy_user_candidates(model, users, movies, n).drop(
            "merit"
        )
        candidates = candidates.unionByName(recommendations.select(candidates.columns))
        recommendations = checkpoint(
            _top_movies_per_user(
                candidates.groupBy(PAIR_KEY).agg(F.max("score").alias("score")), n
            )
        )
        recommendations = model.predict(recommendations).withColumnRenamed(
            "n_raters", "support"
        )
    return recommendations.select("user_id", "rank", "movie_id", "score", "support")


def _top_movies_per_user(scored: DataFrame, n: int) -> DataFrame:
    return top_per_key(scored, ["user_id"], "score", "movie_id", n)


def _search_heavy_user_candidates(
    model: NeighbourModel, users: DataFrame, movies: DataFrame, n: int
):
    """Run a top-``n`` search over each heavy neighbour's movies, which are too many to enumerate."""
    candidates = get_heavy_user_ratings(model.histories).selectExpr(
        "user_id AS block", "movie_id"
    )
    candidates = checkpoint(lookup_join(candidates, movies, "movie_id"))
    query_users = model.neighbours().selectExpr("user_id", "neighbour_id AS block")
    query_users = lookup_join(
        query_users, candidates.select("block").distinct(), "block"
    )
    blocks = split_oversized_blocks(query_users.join(users, "user_id"), candidates)
    return search_blocks(*blocks, unpack_histories(model.histories), n)
