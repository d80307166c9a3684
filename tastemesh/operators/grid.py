"""2D grid partitioning of the rating matrix for training.

Users are hash-partitioned into grid rows and movies into grid columns; both are called *stripes*.
Each stripe has enough solvers for their sums to fit in memory, and a cell exchanges messages only
with the solvers of its own row and column. In a square grid of B cells, each id is therefore
replicated to sqrt(B) cells instead of all B.

When users form communities, a single column is cheaper: each row holds entire communities, and a
movie is sent only to the few rows in which it was rated, regardless of the total number of rows.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tastemesh.functions.letters import MOVIES, USERS
from tastemesh.operators.ratings import PAIR_KEY

# The overhead of fetching one shuffle message is roughly the cost of transferring this many rows.
_ROWS_PER_MESSAGE = 1_000
_MIN_SOLVER_ROWS = 100_000


class Grid(NamedTuple):
    """The layout of cells and solvers for a rating matrix. Tuples are ordered (users, movies).

    Attributes:
        most_ratings: the maximum number of ratings for a single id.
        solver_rows: the maximum number of rows of sums per solver.
        n_cores: the target parallelism; solvers may be sized below ``solver_rows`` to reach it.
        cell_movies: the mean number of movies per cell, if rows are partitioned by community. Each
            rating then carries its user's grid row in a ``stripe`` column.
    """

    n_stripes: tuple[int, int]
    n_ids: tuple[int, int]
    most_ratings: tuple[int, int]
    cell_ratings: int
    solver_rows: int
    n_cores: int = 1
    cell_movies: int | None = None

    @classmethod
    def cheapest(cls, n_cells: int, *sizes) -> "Grid":
        """Return the grid of roughly ``n_cells`` cells with the lowest shuffle cost."""
        widths = (2**power for power in range(n_cells.bit_length()))
        grids = (cls((math.ceil(n_cells / width), width), *sizes) for width in widths)
        return min(grids, key=lambda grid: grid.traffic)

    @property
    def traffic(self) -> int:
        """The estimated shuffle cost per iteration, in rows, including message overhead."""
        return self.n_rows + _ROWS_PER_MESSAGE * self.n_letters

    @property
    def n_cells(self) -> int:
        return math.prod(self.n_stripes)

    @property
    def users_in_place(self) -> bool:
        """Whether each user's ratings are co-located in one cell, so users can be solved locally."""
        return self.n_stripes[MOVIES] == 1 and self.most_ratings[
            USERS
        ] <= self.hot_above(USERS)

    @property
    def n_letters(self) -> int:
        """An approximate upper bound on the messages sent per iteration."""
        messages_per_cell = (
            min(self._solvers_per_stripe(side), self._ids_per_cell(side))
            for side in self._sides_sent
        )
        return 2 * self.n_cells * sum(messages_per_cell)

    @property
    def n_rows(self) -> int:
        """An approximate upper bound on the vectors and rows of sums sent per iteration."""
        return 2 * self.n_cells * sum(map(self._ids_per_cell, self._sides_sent))

    def n_solvers(self, side: int) -> int:
        return self.n_stripes[side] * self._solvers_per_stripe(side)

    def hot_above(self, side: int) -> int:
        """Return the hot-key threshold: the rating count at which one id doubles its stripe's size."""
        return self.cell_ratings * self.n_stripes[1 - side]

    def solver(self, side: int) -> Column:
        """Return the solver index for a row's user or movie."""
        if side == USERS and self.cell_movies:
            index_in_stripe = (
                f"pmod(xxhash64(user_id), {self._solvers_per_stripe(USERS)})"
            )
            return F.expr(f"int(stripe + {self.n_stripes[USERS]} * {index_in_stripe})")
        return F.expr(f"int(pmod(xxhash64({PAIR_KEY[side]}), {self.n_solvers(side)}))")

    def cell(self, hot_ids: Sequence[list[int]]) -> Column:
        """Return a rating's cell index. Ratings of hot ids are salted across all stripes."""
        user_partition_expr = (
            F.col("stripe") if self.cell_movies else F.xxhash64("user_id")
        )
        default_exprs = user_partition_expr, F.xxhash64("movie_id")
        row, column = (
            F.pmod(
                F.when(F.col(key).isin(side_hot_ids), F.xxhash64(*PAIR_KEY)).otherwise(
                    default_expr
                ),
                n,
            )
            for key, side_hot_ids, default_expr, n in zip(
                PAIR_KEY, hot_ids, default_exprs, self.n_stripes, strict=True
            )
        )
        return (row * self.n_stripes[MOVIES] + column).cast("int")

    @property
    def _sides_sent(self) -> tuple[int, ...]:
        return (MOVIES,) if self.users_in_place else (USERS, MOVIES)

    def _ids_per_cell(self, side: int) -> int:
        if side == MOVIES and self.cell_movies:
            return self.cell_movies
        return min(self.n_ids[side] // self.n_stripes[side] + 1, self.cell_ratings)

    def _solvers_per_stripe(self, side: int) -> int:
        stripe_rows = self.n_stripes[1 - side] * self._ids_per_cell(side)
        max_useful_solvers = min(
            stripe_rows // _MIN_SOLVER_ROWS,
            self._ids_per_cell(side) // _ROWS_PER_MESSAGE,
        )
        parallelism = min(max_useful_solvers, self.n_cores // self.n_stripes[side])
        return max(math.ceil(stripe_rows / self.solver_rows), parallelism)
