"""Synthetic skewed ratings in which many users rate the same popular movies."""

import numpy as np
import pyarrow as pa

from tastemesh.operators.ratings import RATING_COLUMNS
from tastemesh.sources.workspace import checkpoint


def matrix_to_ratings_df(spark, matrix: np.ndarray):
    """Convert non-NaN matrix entries to ratings, using their indices as user and movie ids."""
    user_ids, movie_ids = np.nonzero(~np.isnan(matrix))
    return _table(spark, user_ids, movie_ids, matrix[user_ids, movie_ids])


def generate_popular_movie_ratings(
    spark, n_users: int, n_popular: int, popular_per_user: range
) -> tuple:
    """Generate ratings of five movies unique to each user and a sample of the popular movies.

    Return the ratings DataFrame and a boolean mask of the popular movies each user rated.
    """
    rng = np.random.default_rng(n_users)
    rated_mask = rng.random((n_users, n_popular)).argsort(axis=1) < rng.choice(
        popular_per_user, (n_users, 1)
    )
    user_ids, movie_ids = np.nonzero(rated_mask)
    unique_idx = np.arange(5 * n_users)
    user_ids = np.append(user_ids, unique_idx // 5)
    movie_ids = np.append(movie_ids, -1 - unique_idx)
    return _table(spark, user_ids, movie_ids, np.full(len(user_ids), 3.0)), rated_mask


def _table(spark, *columns: np.ndarray):
    return checkpoint(spark.createDataFrame(pa.table(list(columns), RATING_COLUMNS)))
