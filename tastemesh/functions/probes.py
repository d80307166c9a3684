"""Approximate nearest-neighbour search over unit vectors, using an inverted file (IVF) index.

Each vector is assigned to the inverted list of its nearest centroid. A query probes the list of its
own nearest centroid, and every list whose centroid is at most some *slack* further away. The slack
is calibrated by running an exact search on a sample of the queries and choosing the smallest value
that reaches the target recall.
"""

from collections.abc import Iterator

import numpy as np

from tastemesh.functions import arrays
from tastemesh.settings import SEED

RECALL_SAMPLE_QUERIES = 1_000

_VECTORS_PER_LIST = 256
_KMEANS_ITERATIONS = 4
_QUERY_BATCH_SIZE = 8_192


def centroid_distance_gaps(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return half the squared distance from each row to each centroid, minus the row's minimum."""
    scores = x @ centroids.T - (centroids**2).sum(axis=1) / 2
    return scores.max(axis=1, keepdims=True) - scores


def calibrate_probe_slack(gaps: np.ndarray, miss_rate: float) -> float:
    """Return the smallest slack that covers all but ``miss_rate`` of the true neighbours' gaps."""
    return float(np.quantile(gaps, 1 - miss_rate, method="higher"))


def exact_nearest(
    x: np.ndarray, y: np.ndarray, n: int, floors: np.ndarray | None = None
) -> tuple:
    """Return (row, column, dot product) for each row's top ``n`` matches above its floor score."""
    floors = np.full(len(x), -np.inf) if floors is None else floors
    results = []
    for chunk in arrays.batch_slices_by_cost(np.full(len(x), len(y))):
        scores = x[chunk] @ y.T
        active_rows = np.flatnonzero(scores.max(axis=1) > floors[chunk])
        scores = scores[active_rows]
        row, column = arrays.top_n_indices(
            scores, scores > floors[chunk][active_rows, None], n
        )
        results.append((chunk.start + active_rows[row], column, scores[row, column]))
    return tuple(map(np.concatenate, zip(*results)))


def approximate_nearest(
    x: np.ndarray, y: np.ndarray, n: int, miss_rate: float
) -> Iterator[tuple]:
    """Approximate ``exact_nearest`` in batches, missing about ``miss_rate`` of the true neighbours.

    Falls back to exact search when there are too few queries or vectors for calibration to pay off.
    """
    if min(len(x), len(y)) <= 2 * max(RECALL_SAMPLE_QUERIES, n):
        yield exact_nearest(x, y, n)
        return
    rng = np.random.default_rng(SEED)
    centroids, labels = _fit_kmeans(y, n, rng)
    lists = [np.flatnonzero(labels == label) for label in range(len(centroids))]
    sample = x[rng.choice(len(x), RECALL_SAMPLE_QUERIES, replace=False)]
    row, column, _ = exact_nearest(sample, y, n)
    slack = calibrate_probe_slack(
        centroid_distance_gaps(sample, centroids)[row, labels[column]], miss_rate
    )
    # Group queries by nearest centroid, so that a batch probes few lists, each with many rows.
    order = np.argsort(_assign_to_centroids(x, centroids), kind="stable")
    for rows in np.split(order, range(_QUERY_BATCH_SIZE, len(x), _QUERY_BATCH_SIZE)):
        row, column, score = _probe_lists(x[rows], y, n, centroids, lists, slack)
        yield rows[row], column, score


def _probe_lists(
    x: np.ndarray, y: np.ndarray, n: int, centroids, lists: list, slack: float
) -> tuple:
    """Take each row's top ``n`` from its nearest list, then probe the others for better matches."""
    gaps = centroid_distance_gaps(x, centroids)
    results = []
    floors = np.full(len(x), -np.inf)
    is_nearest = gaps.argmin(axis=1) == np.arange(len(lists))[:, None]
    for probe_masks in (is_nearest, (gaps.T <= slack) & ~is_nearest):
        for query_mask, columns in zip(probe_masks, lists):
            if len(rows := np.flatnonzero(query_mask)):
                row, column, score = exact_nearest(x[rows], y[columns], n, floors[rows])
                results.append((rows[row], columns[column], score))
                is_nth = places(row) == n - 1
                floors[rows[row[is_nth]]] = score[is_nth]
    row, column, score = map(np.concatenate, zip(*results))
    order = np.lexsort((column, -arrays.to_ranking_keys(score), row))
    top_idx = order[places(row[order]) < n]
    return row[top_idx], column[top_idx], score[top_idx]


def places(sorted_values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group of equal values."""
    return np.arange(len(sorted_values)) - sorted_values.searchsorted(sorted_values)


def _assign_to_centroids(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = arrays.batch_slices_by_cost(np.full(len(x), len(centroids)))
    return np.concatenate(
        [centroid_distance_gaps(x[chunk], centroids).argmin(axis=1) for chunk in chunks]
    )


def _fit_kmeans(
    y: np.ndarray, min_size: int, rng: np.random.Generator
) -> tuple[np.ndarray, ...]:
    """Return k-means centroids and row labels, dropping clusters smaller than ``min_size``."""
    centroids = y[
        rng.choice(len(y), len(y) // max(_VECTORS_PER_LIST, min_size), replace=False)
    ]
    for _ in range(_KMEANS_ITERATIONS):
        clusters = arrays.group_indices_by_value(
            _assign_to_centroids(y, centroids)
        ).values()
        centroids = np.array([y[rows].mean(axis=0) for rows in clusters])
    while True:
        labels = _assign_to_centroids(y, centroids)
        has_min_size = np.bincount(labels, minlength=len(centroids)) >= min_size
        if has_min_size.all():
            return centroids, labels
        centroids = centroids[has_min_size]
