"""Loss functions for matrix factorisation with alternating least squares (ALS).

With one side's vectors fixed, each vector of the other side solves a small least-squares problem
whose normal equations are sums over its ratings. A loss defines the ``terms`` of those sums, and
``solve`` turns the sums into vectors. The sums support partial aggregation, so no single task needs
all ratings of a hot key.

``terms`` only uses indexing and multiplication, so it works on both Spark columns and NumPy arrays.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np

from tastemesh.settings import RANK, REGULARISATION


class Gram(NamedTuple):
    """The Gram matrix ``F'F`` of a factor matrix F, and the number of rows in F."""

    matrix: np.ndarray
    n_vectors: int

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Gram":
        """Compute the Gram matrix of in-memory vectors."""
        return cls(vectors.T @ vectors, len(vectors))

    def regularised(self, reg: float) -> np.ndarray:
        """Return ``F'F + reg * n_vectors * I``."""
        return self.matrix + reg * self.n_vectors * np.eye(len(self.matrix))


@dataclass(frozen=True)
class Loss:
    """Base class for losses, holding the number of factors and the L2 regularisation strength."""

    rank: int = RANK
    reg: float = REGULARISATION

    def __post_init__(self):
        if self.rank < 1 or self.reg <= 0:
            raise ValueError("rank and reg must be positive")

    @property
    def n_sums(self) -> int:
        """The number of sums in one vector's normal equations."""
        return len(list(self.terms(0.0, np.zeros(self.rank))))

    def terms(self, rating, factors) -> Iterator:
        """Yield one rating's contribution to each sum, given the fixed side's ``factors[i]``."""
        raise NotImplementedError

    def solve(self, sums: np.ndarray, fixed_gram: Gram) -> np.ndarray:
        """Solve the normal equations, returning one vector per row of ``sums``."""
        raise NotImplementedError


@dataclass(frozen=True)
class AllCells(Loss):
    """Fit the full matrix, treating unrated cells as zeros.

    Minimises ``|R - XY'|^2 + reg * n_movies * |X|^2 + reg * n_users * |Y|^2``. All vectors of a
    side share one coefficient matrix, so the zeros add no computation.
    """

    def terms(self, rating, factors) -> Iterator:
        return (rating * factors[i] for i in range(self.rank))

    def solve(self, sums: np.ndarray, fixed_gram: Gram) -> np.ndarray:
        return np.linalg.solve(fixed_gram.regularised(self.reg), sums.T).T


@dataclass(frozen=True)
class RatedCellsLoss(Loss):
    """Fit the rated cells only, with the penalty ``reg * (|X|^2 + |Y|^2)``."""

    reg: float = 4.0

    def terms(self, rating, factors) -> Iterator:
        yield from (rating * factors[i] for i in range(self.rank))
        for i, j in combinations_with_replacement(range(self.rank), 2):
            yield factors[i] * factors[j]

    def solve(self, sums: np.ndarray, fixed_gram: Gram) -> np.ndarray:
        return self._solve(self._rated_grams(sums), sums[:, : self.rank])

    def _rated_grams(self, sums: np.ndarray) -> np.ndarray:
        i, j = np.triu_indices(self.rank)
        grams = np.empty((len(sums), self.rank, self.rank))
        grams[:, i, j] = grams[:, j, i] = sums[:, self.rank :]
        return grams

    def _solve(self, grams: np.ndarray, rhs: np.ndarray) -> np.ndarray:
        return np.linalg.solve(grams + self.reg * np.eye(self.rank), rhs[..., None])[
            ..., 0
        ]


@dataclass(frozen=True)
class ImplicitFeedbackLoss(RatedCellsLoss):
    """Fit the full matrix, weighting rated cells by ``1 + confidence`` and unrated cells by 1.

    When every rating is 1, this is the model of Hu, Koren and Volinsky (2008).
    """

    rank: int = 8
    reg: float = 8.0
    confidence: float = 1.0

    def solve(self, sums: np.ndarray, fixed_gram: Gram) -> np.ndarray:
        grams = fixed_gram.matrix + self.confidence * self._rated_grams(sums)
        return self._solve(grams, (1 + self.confidence) * sums[:, : self.rank])
