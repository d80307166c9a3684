"""Per-tile scoring kernels for the neighbour model. A *vote* is a neighbour's rating of a movie.

A tile consists of three record batches:

- ``lists``: user_id, neighbour_ids, similarities.
- ``histories`` of those neighbours: user_id, mean_rating, movie_ids, rating_values.
- ``marked``: user_id, movie_ids. The movies to look up or to exclude, depending on the function.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tastemesh.functions import arrays


class _Votes(NamedTuple):
    """Parallel arrays of the votes for a chunk of (user, movie) pairs, which ``pair`` indexes."""

    pair: np.ndarray
    rank: np.ndarray
    neighbour_id: np.ndarray
    similarity: np.ndarray
    rating: np.ndarray
    neighbour_mean: np.ndarray


def score_movies(
    lists, histories, marked=None, n: int | None = None
) -> Iterator[tuple]:
    """Yield (user, movie, score, weight, support), excluding the movies in ``marked``.

    If ``n`` is given, keep only each user's top ``n`` movies.
    """
    lists = lists.sort_by("user_id")
    user_ids = lists["user_id"].to_numpy()
    movie_ids = np.sort(histories["movie_ids"].flatten().unique())
    for terms, unmarked in _iter_all_votes(lists, histories, marked, movie_ids):
        weight = terms.total(terms.left)
        score = arrays.divide(terms.total(terms.left * terms.right), weight)
        is_candidate = unmarked & (weight != 0)
        cells = (
            np.nonzero(is_candidate)
            if n is None
            else arrays.top_n_indices(score, is_candidate, n)
        )
        ids = user_ids[terms.rows][cells[0]], movie_ids[cells[1]]
        yield *ids, score[cells], weight[cells], terms.total()[cells]


def score_by_vectors(lists, histories, marked, vectors, n: int) -> Iterator[tuple]:
    """Yield (user, movie, dot product, support) for each user's top ``n`` movies.

    Candidates must have at least one vote and not be in ``marked``. ``lists`` must also contain
    each user's ``features``, and ``vectors`` has the columns (movie_id, features).
    """
    if not len(vectors):
        return
    lists = lists.sort_by("user_id")
    vectors = vectors.sort_by("movie_id")
    user_ids = lists["user_id"].to_numpy()
    movie_ids = vectors["movie_id"].to_numpy()
    x = arrays.to_matrix(lists["features"])
    y = arrays.to_matrix(vectors["features"])
    for terms, unmarked in _iter_all_votes(lists, histories, marked, movie_ids):
        score = x[terms.rows] @ y.T
        support = terms.total()
        cells = arrays.top_n_indices(score, unmarked & (support > 0), n)
        yield user_ids[terms.rows][cells[0]], movie_ids[cells[1]], score[
            cells
        ], support[cells]


def list_votes(lists, histories, marked, n: int | None = None) -> Iterator[tuple]:
    """Yield (user, movie, neighbour, similarity, rating) for each vote on a movie in ``marked``.

    If ``n`` is given, keep only the ``n`` votes that contribute most to each score.
    """
    for pairs, votes in _lookup_votes(lists, histories, marked):
        votes = votes if n is None else _select_top_votes(votes, n)
        yield *pairs.take(
            votes.pair
        ).columns, votes.neighbour_id, votes.similarity, votes.rating


def sum_votes(lists, histories, marked, sizes: Sequence[int]) -> Iterator[tuple]:
    """Yield (user, movie, weighted mean deviation, weight, vote count) for each marked movie.

    The last three are vectors with one element per neighbourhood size, in ascending order.
    """
    for pairs, votes in _lookup_votes(lists, histories, marked):
        # Bucket each vote by the smallest size that covers its rank; cumsum adds it to larger ones.
        shape = len(pairs), len(sizes) + 1
        bucket = np.ravel_multi_index(
            (votes.pair, np.searchsorted(sizes, votes.rank)), shape
        )
        weighted_deviations = votes.similarity * (votes.rating - votes.neighbour_mean)
        deviation_sum, weight, n_raters = (
            np.bincount(bucket, values, np.prod(shape))
            .reshape(shape)[:, :-1]
            .cumsum(axis=1)
            for values in (weighted_deviations, abs(votes.similarity), None)
        )
        stats_by_size = arrays.divide(deviation_sum, weight), weight, n_raters
        yield *pairs.columns, *map(arrays.to_vectors, stats_by_size)


def _select_top_votes(votes: _Votes, n: int) -> _Votes:
    """Keep each pair's top ``n`` votes by score contribution; ties go to the lower neighbour id."""
    weight = np.bincount(votes.pair, votes.similarity)[votes.pair]
    keys = arrays.to_ranking_keys(
        arrays.divide(votes.similarity * votes.rating, weight)
    )
    order = np.lexsort((votes.neighbour_id, -keys, votes.pair))
    top_idx = order[np.arange(len(order)) - votes.pair.searchsorted(votes.pair) < n]
    return _Votes(*(values[top_idx] for values in votes))


def _iter_all_votes(lists, histories, marked, movie_ids: np.ndarray) -> Iterator[tuple]:
    """Yield the votes on ``movie_ids`` and a mask of unmarked cells for each chunk of users."""
    row, movie, rating = arrays.flatten(histories, "movie_ids", "rating_values")
    column, found = arrays.search_sorted(movie_ids, movie)
    ratings = column[found], histories["user_id"].to_numpy()[row[found]], rating[found]
    similarities = arrays.flatten(lists, "neighbour_ids", "similarities")
    marked_row, marked_column = _get_marked_indices(
        marked, lists["user_id"].to_numpy(), movie_ids
    )
    for terms in arrays.iter_product_terms(
        similarities, ratings, len(lists), len(movie_ids)
    ):
        unmarked = np.ones(
            (terms.rows.stop - terms.rows.start, len(movie_ids)), dtype=bool
        )
        in_chunk = arrays.slice_sorted_range(marked_row, terms.rows)
        unmarked[marked_row[in_chunk] - terms.rows.start, marked_column[in_chunk]] = (
            False
        )
        yield terms, unmarked


def _pairs(marked) -> pa.RecordBatch:
    row, movie = arrays.flatten(marked, "movie_ids")
    return pa.record_batch({"user_id": marked["user_id"].take(row), "movie_id": movie})


def _get_marked_indices(
    marked, user_ids: np.ndarray, movie_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the row and column indices of marked movies found in ``movie_ids``, sorted by row."""
    if marked is None:
        return user_ids[:0], movie_ids[:0]
    pairs = _pairs(marked.sort_by("user_id"))
    column, is_rated = arrays.search_sorted(movie_ids, pairs["movie_id"].to_numpy())
    return (
        user_ids.searchsorted(pairs["user_id"].to_numpy())[is_rated],
        column[is_rated],
    )


def _lookup_votes(lists, histories, marked) -> Iterator[tuple[pa.RecordBatch, _Votes]]:
    """Look up each marked movie in the rating histories of its user's neighbours."""
    lists = lists.sort_by("user_id")
    pairs = _pairs(marked).sort_by("movie_id")
    list_idx, neighbour, similarity = arrays.flatten(
        lists, "neighbour_ids", "similarities"
    )
    neighbour_ids, neighbour_idx = np.unique(neighbour, return_inverse=True)
    movie_ids, movie_idx = np.unique(pairs["movie_id"].to_numpy(), return_inverse=True)
    cells, rating, mean = _index_ratings(histories, movie_ids, neighbour_ids)

    user_idx = lists["user_id"].to_numpy().searchsorted(pairs["user_id"].to_numpy())
    start = list_idx.searchsorted(user_idx)
    length = list_idx.searchsorted(user_idx, "right") - start
    for chunk in arrays.batch_slices_by_cost(length):
        pair = np.repeat(np.arange(chunk.start, chunk.stop), length[chunk])
        entry = arrays.concat_ranges(start[chunk], length[chunk])
        rating_idx, found = arrays.search_sorted(
            cells, movie_idx[pair] * len(neighbour_ids) + neighbour_idx[entry]
        )
        pair = pair[found]
        entry = entry[found]
        rating_idx = rating_idx[found]
        rank = entry - start[pair] + 1
        neighbour_fields = (neighbour[entry], similarity[entry])
        yield pairs[chunk], _Votes(
            pair - chunk.start,
            rank,
            *neighbour_fields,
            rating[rating_idx],
            mean[rating_idx],
        )


def _index_ratings(
    histories, movie_ids: np.ndarray, user_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return sorted flat indices of the rated movie-by-user cells, with ratings and user means."""
    row, movie, rating = arrays.flatten(histories, "movie_ids", "rating_values")
    movie_idx, found = arrays.search_sorted(movie_ids, movie)
    cells = (
        movie_idx * len(user_ids)
        + user_ids.searchsorted(histories["user_id"].to_numpy())[row]
    )
    order = np.flatnonzero(found)[np.argsort(cells[found])]
    return cells[order], rating[order], histories["mean_rating"].to_numpy()[row[order]]
