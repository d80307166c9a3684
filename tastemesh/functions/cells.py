"""Branch-and-bound maximum inner product search within one tile.

The tile's movie vectors are recursively partitioned into a tree of cells. Each cell has a bounding
ellipsoid that captures both the direction and the norm of its vectors and gives an upper bound on
their scores. The search starts at each user's most promising leaf, then prunes cells that cannot
beat the user's current n-th best result.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np

from tastemesh.functions import arrays
from tastemesh.settings import RANKING_DECIMALS, SEED

# A movie that could still tie after rounding must be considered, since it may have the lower id.
TIE_MARGIN = 2 * 10.0**-RANKING_DECIMALS

# Relative margin added to each bound, so floating-point error cannot push a score above it.
BOUND_MARGIN = 1e-9

# Recall tuning tries these bound scales in order on a sample of this many users. Alpha is the
# maximum probability of accepting a scale that misses the recall target.
CANDIDATE_BOUND_SCALES = (0.75, 0.85, 0.95)
RECALL_SAMPLE_USERS = 300
RECALL_TEST_ALPHA = 0.01

_LIKELY_BOUND_SCALE = 0.5
_MIN_AXIS_LENGTH = 1e-4
_LEAF_SIZE = 24
_SPLITS_PER_LEVEL = 2

# Users are searched in batches of this size to limit the number of scores held in memory.
_USER_BATCH_SIZE = 16_384


class Outline(NamedTuple):
    """A bounding ellipsoid, ``centre + axes @ u`` for ``|u| <= 1``, and the maximum vector norm."""

    centre: np.ndarray
    axes: np.ndarray
    longest: float

    @classmethod
    def around(cls, vectors: np.ndarray) -> "Outline":
        """Fit the vectors' covariance ellipsoid and scale it to enclose all of them."""
        centre = vectors.mean(axis=0)
        max_norm = _lengths(vectors).max()
        centred = vectors - centre
        eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred)
        deviations = np.sqrt(
            np.maximum(eigenvalues, _MIN_AXIS_LENGTH**2 * eigenvalues[-1])
        )
        if not deviations.all():
            return cls(centre, np.zeros_like(eigenvectors), max_norm)
        radius = _lengths(centred @ eigenvectors / deviations).max()
        return cls(centre, eigenvectors * deviations * radius, max_norm)

    def bounds(self, user_vectors: np.ndarray, reach: float = 1.0) -> np.ndarray:
        """Return each user's upper bound on the score of any enclosed vector.

        A ``reach`` below 1 shrinks the ellipsoid. Few vectors lie near its surface in exactly a
        user's direction, so the bound then usually holds but is not guaranteed.
        """
        ellipsoid_bound = user_vectors @ self.centre + reach * _lengths(
            user_vectors @ self.axes
        )
        norm_bound = _lengths(user_vectors) * self.longest
        return np.minimum(ellipsoid_bound, norm_bound) + BOUND_MARGIN * norm_bound


class Cell(NamedTuple):
    """A search tree node: sorted vector row indices, their bounding ellipsoid and child cells."""

    rows: np.ndarray
    outline: Outline
    parts: list["Cell"]

    @classmethod
    def of(cls, vectors: np.ndarray, rows: np.ndarray) -> "Cell":
        partitions = [rows]
        for _ in range(_SPLITS_PER_LEVEL):
            partitions = [
                half
                for partition in partitions
                for half in _bisect_vectors(vectors, partition)
            ]
        children = [
            cls.of(vectors, partition)
            for partition in partitions
            if len(partitions) > 1
        ]
        children.sort(key=lambda child: -child.outline.longest)
        return cls(rows, Outline.around(vectors[rows]), children)


class TopNSearch:
    """Find the top ``n`` rows of ``y`` for each row of ``x``, breaking ties by lowest row index.

    The score is the dot product, minus ``penalty`` at the ``rated`` (rows, columns). See
    ``Outline.bounds`` for ``reach``. ``whole`` is an optional prebuilt root cell for ``y``.

    Attributes:
        merits, columns: each user's top scores and their row indices in ``y``, best first.
            Unfilled slots have a score of negative infinity.
        n_scores, n_bounds: the number of scores and bounds computed.
    """

    def __init__(
        self,
        x: np.ndarray,
        y: np.ndarray,
        rated: tuple[np.ndarray, np.ndarray],
        n: int,
        penalty: float = math.inf,
        reach: float = 1.0,
        whole: Cell | None = None,
    ):
        self._x = x
        self._y = y
        self._penalty = penalty
        self._reach = reach
        column_order = np.argsort(rated[1], kind="stable")
        self._raters = rated[0][column_order]
        self._first_rater = rated[1][column_order].searchsorted(np.arange(len(y) + 1))
        self.merits = np.full((len(x), n), -np.inf)
        self.columns = np.zeros((len(x), n), dtype=np.intp)
        self.n_scores = self.n_bounds = 0

        self._start = np.zeros(len(x), dtype=np.intp)
        whole = whole or Cell.of(y, np.arange(len(y)))
        all_users = np.arange(len(x))
        for users in np.array_split(all_users, len(x) // _USER_BATCH_SIZE + 1):
            self._descend(whole, users)
            self._explore(whole, users)

    def _descend(self, cell: Cell, users: np.ndarray) -> None:
        """Initialise each user's top-N list by greedily descending to the most promising leaf."""
        if not cell.parts:
            self._start[users] = cell.rows[0]
            self._score(cell.rows, users)
            return
        self.n_bounds += len(users) * len(cell.parts)
        best_children = select_best_partitions(
            self._x[users], [child.outline for child in cell.parts]
        )
        for child_index, user_indices in arrays.group_indices_by_value(
            best_children
        ).items():
            self._descend(cell.parts[child_index], users[user_indices])

    def _explore(self, cell: Cell, users: np.ndarray) -> None:
        if not cell.parts:
            self._score(cell.rows, users[self._start[users] != cell.rows[0]])
            return
        user_vectors = self._x[users]
        self.n_bounds += len(users) * len(cell.parts)
        for child in cell.parts:
            bounds = child.outline.bounds(user_vectors, self._reach)
            nth_best = self.merits[users, -1], self.columns[users, -1]
            active_users = users[can_enter_top_n(bounds, child.rows[0], *nth_best)]
            if len(active_users):
                self._explore(child, active_users)

    def _score(self, columns: np.ndarray, users: np.ndarray) -> None:
        self.n_scores += len(users) * len(columns)
        starts = self._first_rater[columns]
        n_raters = self._first_rater[columns + 1] - starts
        rows, found = arrays.search_sorted(
            users, self._raters[arrays.concat_ranges(starts, n_raters)]
        )
        scores = self._x[users] @ self._y[columns].T
        scores[
            rows[found], np.repeat(np.arange(len(columns)), n_raters)[found]
        ] -= self._penalty
        can_improve = scores.max(axis=1) >= self.merits[users, -1] - TIE_MARGIN
        to_update = users[can_improve]
        if len(to_update):
            merged = _merge_top_n(
                self.merits[to_update],
                self.columns[to_update],
                scores[can_improve],
                columns,
            )
            self.merits[to_update], self.columns[to_update] = merged


def tune_search_for_recall(
    x, y, rated, n: int, penalty: float = math.inf, recall: float = 1.0
) -> TopNSearch:
    """Run a ``TopNSearch`` with the smallest candidate ``reach`` shown to meet the target ``recall``.

    Recall is estimated by comparing approximate and exact search on a random sample of users. Falls
    back to exact search if no candidate passes or there are too few users for sampling to pay off.
    """
    root = Cell.of(y, np.arange(len(y)))
    if recall < 1 and len(x) > 2 * RECALL_SAMPLE_USERS:
        sample = np.sort(
            np.random.default_rng(SEED).choice(
                len(x), RECALL_SAMPLE_USERS, replace=False
            )
        )
        rows, in_sample = arrays.search_sorted(sample, rated[0])
        sample_rated = rows[in_sample], rated[1][in_sample]
        search_sample = partial(
            TopNSearch, x[sample], y, sample_rated, n, penalty, whole=root
        )
        thresholds = search_sample().merits[:, -1:]
        for reach in CANDIDATE_BOUND_SCALES:
            if _passes_hoeffding_test(
                recall, np.mean(search_sample(reach).merits >= thresholds - TIE_MARGIN)
            ):
                return TopNSearch(x, y, rated, n, penalty, reach, root)
    return TopNSearch(x, y, rated, n, penalty, whole=root)


def _passes_hoeffding_test(target: float, observed: float) -> bool:
    """Return whether the sample recall rules out a true recall below ``target`` (Hoeffding, 1963)."""
    outcomes = (observed, target), (1 - observed, 1 - target)
    kl_divergence = sum(p * math.log(p / q) for p, q in outcomes if p)
    return (
        observed > target
        and math.exp(-RECALL_SAMPLE_USERS * kl_divergence) <= RECALL_TEST_ALPHA
    )


def can_enter_top_n(
    bounds: np.ndarray, lowest_id: int, nth_scores: np.ndarray, nth_ids: np.ndarray
):
    """Return whether a group of movies could beat each user's n-th result. Lower ids win ties."""
    bound_keys = arrays.to_ranking_keys(bounds)
    nth_keys = arrays.to_ranking_keys(nth_scores)
    return (bound_keys > nth_keys) | ((bound_keys == nth_keys) & (lowest_id < nth_ids))


def select_best_partitions(
    user_vectors: np.ndarray, ellipsoids: list[Outline]
) -> np.ndarray:
    """Return, for each user, the index of the ellipsoid most likely to contain a high score."""
    best_indices = np.zeros(len(user_vectors), np.intp)
    best_bounds = np.full(len(user_vectors), -np.inf)
    for i, ellipsoid in enumerate(ellipsoids):
        bounds = ellipsoid.bounds(user_vectors, _LIKELY_BOUND_SCALE)
        best_indices[bounds > best_bounds], best_bounds = i, np.maximum(
            best_bounds, bounds
        )
    return best_indices


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def _bisect_vectors(vectors: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Split rows along the first principal component, at the mean unless that is too unbalanced."""
    if len(rows) <= _LEAF_SIZE:
        return [rows]
    centred = vectors[rows] - vectors[rows].mean(axis=0)
    projections = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
    min_size = len(rows) // _LEAF_SIZE
    split_index = np.clip(
        np.count_nonzero(projections < 0), min_size, len(rows) - min_size
    )
    return [
        np.sort(half)
        for half in np.split(
            rows[np.argsort(projections, kind="stable")], [split_index]
        )
    ]


def _merge_top_n(
    scores: np.ndarray,
    columns: np.ndarray,
    new_scores: np.ndarray,
    new_columns: np.ndarray,
):
    """Merge new candidates into each row's top-N scores and columns, best first."""
    n = scores.shape[1]
    rows = np.arange(len(new_scores))
    keys = arrays.to_ranking_keys(new_scores)
    scores = np.tile(scores, 2)
    columns = np.tile(columns, 2)
    for rank in range(n):
        best = keys.argmax(axis=1)
        scores[:, rank], columns[:, rank] = new_scores[rows, best], new_columns[best]
        keys[rows, best] = new_scores[rows, best] = -np.inf
    order = np.lexsort((columns, -arrays.to_ranking_keys(scores)))[:, :n]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(columns, order, 1)
