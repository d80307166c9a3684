"""Explain recommendations by attributing their scores to the user's own ratings.

A user's factor vector is the rating-weighted sum of the influence vectors of the movies they rated.
A score therefore decomposes exactly into one contribution per rating (Hu, Koren and Volinsky, 2008).
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.functions import arrays
from tastemesh.functions.vectors import dot
from tastemesh.operators.als import iterate_als
from tastemesh.operators.factors import compute_influence_vectors
from tastemesh.operators.keyed import hint_join_if_small, lookup_join, top_per_key
from tastemesh.operators.losses import AllCells
from tastemesh.operators.retrieval import top_movies
from tastemesh.settings import ITERATIONS, TOP_N, RANK, Limits
from tastemesh.sources.workspace import checkpoint, checkpoint_with

DEFAULT_N_REASONS = 3

_RECOMMENDATION_KEY = ["user_id", "rank"]


def recommend_with_reasons(
    ratings: DataFrame,
    loss: AllCells = AllCells(),
    iterations: int = ITERATIONS,
    n: int = TOP_N,
    n_reasons: int = DEFAULT_N_REASONS,
) -> DataFrame:
    """Fit ALS and run ``explain_scores`` on each user's top ``n`` unseen movies.

    ``ratings`` should be stored or checkpointed.
    """
    if iterations < 2:
        raise ValueError("at least two iterations are needed")
    # The final user factors were fitted against the previous iteration's movie factors.
    previous_fit, fit = islice(
        iterate_als(ratings, loss, keep=2), iterations - 2, iterations
    )
    influence_vectors = compute_influence_vectors(
        previous_fit.movies(), loss, previous_fit.movie_gram
    )
    influence_vectors = hint_join_if_small(
        influence_vectors, previous_fit.movie_gram.n_vectors
    )
    recommendations = checkpoint(top_movies(fit.users(), fit.movies(), ratings, n))
    return explain_scores(
        recommendations, ratings, fit.movies(), influence_vectors, n_reasons, loss.rank
    )


def explain_scores(
    recommendations: DataFrame,
    ratings: DataFrame,
    movies: DataFrame,
    influence_vectors: DataFrame,
    n_reasons: int = DEFAULT_N_REASONS,
    rank: int = RANK,
) -> DataFrame:
    """Return the user's top contributing ratings for each (user_id, rank, movie_id, score).

    Results are numbered by ``reason_no`` and include ``reason_movie_id``, its ``rating`` and the
    signed ``contribution``. Each user's recommendations are packed into one row, so a heavy user's
    ratings can be split across tasks, each of which emits only its top contributions.

    Args:
        recommendations: read twice, so they should be stored or checkpointed.
        movies: the movie factors used to compute the scores.
        influence_vectors: the output of ``compute_influence_vectors`` for the movie factors that
            the users were fitted against.
    """
    rec_factors = lookup_join(
        movies, recommendations.select("movie_id").distinct(), "movie_id", "left_semi"
    )
    rec_factors, n_rec_movies = checkpoint_with(
        rec_factors.withColumnRenamed("features", "listed"), "count(*)"
    )
    # Usually few distinct movies are recommended, so their vectors need not be shuffled per user.
    can_broadcast = (
        n_rec_movies <= Limits.of(recommendations.sparkSession).broadcast_keys
    )
    rec_factors = hint_join_if_small(rec_factors, n_rec_movies)
    entries = recommendations.select(*_RECOMMENDATION_KEY, "movie_id", "score")
    entries = (
        entries if can_broadcast else lookup_join(entries, rec_factors, "movie_id")
    )
    entry = F.struct(*entries.drop("user_id").columns)
    recs_by_user = entries.groupBy("user_id").agg(
        F.collect_list(entry).alias("entries")
    )
    rated = lookup_join(ratings, influence_vectors, "movie_id")
    rated = rated.withColumnRenamed("movie_id", "reason_movie_id")
    attributions = lookup_join(rated, recs_by_user, "user_id").selectExpr(
        "*", "inline(entries)"
    )
    attributions = (
        lookup_join(attributions, rec_factors, "movie_id")
        if can_broadcast
        else attributions
    )
    reason_cols = "movie_id", "score", "reason_movie_id", "rating"
    contribution = (F.col("rating") * dot("features", "listed", rank)).alias(
        "contribution"
    )
    attributions = attributions.select(*_RECOMMENDATION_KEY, *reason_cols, contribution)
    attributions = attributions.mapInArrow(
        partial(_prefilter_top_contributions, n=n_reasons), attributions.schema
    )
    top_reasons = top_per_key(
        attributions,
        _RECOMMENDATION_KEY,
        "contribution",
        "reason_movie_id",
        n_reasons,
        "reason_no",
    )
    return top_reasons.select(
        *_RECOMMENDATION_KEY, "reason_no", *reason_cols, "contribution"
    )


def _prefilter_top_contributions(
    batches: Iterator[pa.RecordBatch], n: int
) -> Iterator[pa.RecordBatch]:
    """Keep each batch's top ``n`` contributions per recommendation to avoid sorting the rest on disk.

    The join leaves a user's ratings adjacent, so few extra rows pass this filter.
    """
    for batch in filter(len, batches):
        columns = *_RECOMMENDATION_KEY, "contribution", "reason_movie_id"
        user, rank, contribution, movie = (batch[name].to_numpy() for name in columns)
        order = np.lexsort((movie, -arrays.to_ranking_keys(contribution), rank, user))
        user, rank = user[order], rank[order]
        group_ids = np.cumsum(
            np.r_[True, (user[1:] != user[:-1]) | (rank[1:] != rank[:-1])]
        )
        yield batch.take(
            order[np.arange(len(group_ids)) - group_ids.searchsorted(group_ids) < n]
        )
