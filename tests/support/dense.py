"""Brute-force reference implementation of ALS factorisation on dense NumPy matrices."""

import hashlib
from dataclasses import dataclass
from itertools import islice

import numpy as np

from tastemesh.plans import inputs_sql as sql
from tests.support.compare import collect_rows, run_sql


@dataclass
class Matrix:
    """Ratings as a dense matrix, with users and movies in ascending order."""

    users: list[int]
    movies: list[int]
    values: np.ndarray
    present: np.ndarray

    @classmethod
    def of(cls, ratings: list[tuple], users=None, movies=None) -> "Matrix":
        """Build a matrix from (user, movie, rating) rows, filtered to any given users and movies."""
        users = sorted({row[0] for row in ratings} if users is None else users)
        movies = sorted({row[1] for row in ratings} if movies is None else movies)
        user_index, movie_index = (
            {key: i for i, key in enumerate(ids)} for ids in (users, movies)
        )
        values = np.zeros((len(users), len(movies)))
        present = np.zeros(values.shape, dtype=bool)
        for user, movie, rating in ratings:
            if user in user_index and movie in movie_index:
                values[user_index[user], movie_index[movie]] = rating
                present[user_index[user], movie_index[movie]] = True
        return cls(users, movies, values, present)

    @classmethod
    def of_file(cls, data_dir: str) -> "Matrix":
        """Build a matrix from the valid lines of a data directory's matrix file."""
        query = "SELECT user_id, cells FROM matrix_rows ORDER BY 1"
        users, cells = zip(
            *collect_rows(run_sql(data_dir, sql.with_ctes(sql.MATRIX_ROWS_CTE, query)))
        )
        values = np.array(cells)
        return cls(
            list(users), list(range(1, values.shape[1] + 1)), values, values != 0
        )

    def iterations(
        self, start: np.ndarray | None = None, rank: int = 15, reg: float = 0.001
    ):
        """Yield the user factors X and movie factors Y after each ALS iteration."""
        y = init_random_factors(self.movies, rank) if start is None else start
        while True:
            x = solve(self.values, y, reg)
            y = solve(self.values.T, x, reg)
            yield x, y

    def fit(self, iterations: int = 10, **options) -> tuple[np.ndarray, np.ndarray]:
        """Run ALS and return the final factors X and Y."""
        return next(islice(self.iterations(**options), iterations - 1, None))

    def rmse(self, x: np.ndarray, y: np.ndarray) -> float:
        """Return the RMSE over all cells, including unrated ones."""
        return float(np.sqrt(np.mean((self.values - x @ y.T) ** 2)))

    def objective(self, x: np.ndarray, y: np.ndarray, reg: float = 0.001) -> float:
        """Return the squared error over all cells plus the L2 penalties on X and Y."""
        penalty = reg * (len(y) * np.sum(x**2) + len(x) * np.sum(y**2))
        return float(np.sum((self.values - x @ y.T) ** 2) + penalty)

    def best(self, x: np.ndarray, y: np.ndarray) -> list[tuple]:
        """Return each user's top (user, movie, score), ranking rated movies with a 5-star penalty."""
        scores = x @ y.T
        best_columns = np.round(scores - 5 * (self.values >= 0.5), 9).argmax(axis=1)
        return [
            (user, self.movies[c], row[c])
            for user, c, row in zip(self.users, best_columns, scores)
        ]

    def top_unseen(self, x: np.ndarray, y: np.ndarray, n: int = 5) -> list[tuple]:
        """Return (user, rank, movie, score) for each user's top ``n`` unrated movies."""
        recommendations = []
        for user, vector, rated_mask in zip(self.users, x, self.present):
            scores = y @ vector
            order = np.argsort(-np.round(scores, 9), kind="stable")
            ranked_columns = enumerate(order[~rated_mask[order]][:n], 1)
            recommendations += [
                (user, rank, self.movies[c], scores[c]) for rank, c in ranked_columns
            ]
        return recommendations


def solve(
    values: np.ndarray, fixed_factors: np.ndarray, reg: float = 0.001
) -> np.ndarray:
    """Solve for one side's factors by ridge regression, holding the other side's fixed."""
    ridge = reg * len(fixed_factors) * np.eye(fixed_factors.shape[1])
    return (
        values @ fixed_factors @ np.linalg.inv(fixed_factors.T @ fixed_factors + ridge)
    )


def init_random_factors(ids, rank: int = 15) -> np.ndarray:
    """Return deterministic initial factors derived from hashes of the ids."""
    digests = [
        [hashlib.md5(f"init:42:{key}:{p}".encode()) for p in range(rank)] for key in ids
    ]
    return np.array(
        [[int(d.hexdigest()[:8], 16) / 2**32 for d in row] for row in digests]
    )


def to_factor_rows(ids, vectors, *prefix) -> list[tuple]:
    """Flatten vectors into one (*prefix, id, factor_no, weight) row per element."""
    return [
        (*prefix, key, *item)
        for key, row in zip(ids, vectors)
        for item in enumerate(row)
    ]


def read_cells(
    data_dir: str, table: str = "latest", log: str = "ratings"
) -> list[tuple]:
    """Read the ``latest``, ``changed``, ``train`` or ``held_out`` ratings from a rating log."""
    ctes = sql.latest_ratings_cte(log), sql.split(), sql.CHANGED_RATINGS_CTE
    query = f"SELECT user_id, movie_id, rating FROM {table}"
    return collect_rows(run_sql(data_dir, sql.with_ctes(*ctes, query)))


def read_vectors(data_dir: str, side: str) -> tuple[list[int], np.ndarray]:
    """Read the ids and valid vectors of the ``user`` or ``movie`` side, sorted by id."""
    query = f"FROM {'x' if side == 'user' else 'y'} ORDER BY 1"
    ids, vectors = zip(
        *collect_rows(run_sql(data_dir, sql.with_ctes(sql.VALID_VECTORS_CTE, query)))
    )
    return list(ids), np.array(vectors)
