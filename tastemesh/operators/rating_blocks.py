"""Alternating least squares on a grid of rating blocks that are partitioned only once.

The ratings are shuffled once, into the cells of a ``Grid``, and stored bucketed by cell. In a
half-step each cell receives the fixed side's vectors for its own ratings and sends partial sums to
the solvers of the other side, so a popular movie costs only one row per cell. The solvers' partial
Gram matrices are summed once, by tree reduction, and only that sum leaves the executors.
"""

import math
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.functions import arrays
from tastemesh.functions.letters import (
    GRAMS,
    MESSAGE_SCHEMA,
    MOVIES,
    USERS,
    VECTORS,
    Cell,
    Message,
    StackedModels,
    serialize_cell,
    read_messages,
    stream_messages,
    build_solver_messages,
    write_letters,
)
from tastemesh.operators.communities import assign_community_stripes
from tastemesh.operators.grid import Grid
from tastemesh.operators.keyed import broadcast_if_small, lookup_join
from tastemesh.operators.losses import Gram, Loss
from tastemesh.operators.ratings import PAIR_KEY, RATING_COLUMNS
from tastemesh.operators.reduction import FAN_IN, sum_partials_locally, tree_sum
from tastemesh.parallel import run_concurrently
from tastemesh.settings import Limits
from tastemesh.sources.buckets import write_bucketed, generate_balanced_bucket_keys
from tastemesh.sources.workspace import checkpoint_with, release_checkpoint

_MIN_TERMS_PER_TASK = 900_000

# Community detection takes a few passes over the ratings. It is tried only if an iteration would
# otherwise shuffle more than this many rows per rating, and per movie.
_ROWS_PER_RATING, _ROWS_PER_MOVIE = 0.25, 8


class ALSIteration(NamedTuple):
    """The result of one iteration: a solver message builder and a Gram matrix for each side.

    With ``users_in_place``, the users' builder also accepts a custom writer and its output schema.
    """

    letters: tuple[Callable[..., DataFrame], Callable[[], DataFrame]]
    grams: tuple[Gram, Gram]
    users_in_place: bool

    def vectors(self, side: int, columns: slice) -> DataFrame:
        """Return (user_id, features) or (movie_id, features) for the model stored in ``columns``."""
        key = PAIR_KEY[side]
        schema = f"{key} long, features array<double>"

        def extract_vectors(messages: Iterable[Message]) -> Iterator[pa.RecordBatch]:
            for message in messages:
                if message.to == VECTORS:
                    features = arrays.to_vectors(message.rows[:, columns])
                    yield pa.record_batch({key: message.ids, "features": features})

        if side == USERS and self.users_in_place:
            # A separate step would give each task a second Python worker and copy the messages.
            return self.letters[USERS](
                lambda messages: pa.Table.from_batches(extract_vectors(messages)),
                schema,
            )
        vector_messages = self.letters[side]().filter(f"to = {VECTORS}")
        return vector_messages.mapInArrow(
            lambda batches: extract_vectors(read_messages(batches)), schema
        )


class RatingBlocks:
    """Ratings partitioned into grid cells, for training one model per loss.

    Args:
        start: adds initial ``features``, concatenated across models, to a table of ``movie_id``.

    Attributes:
        cells: the bucketed table of (address, packed); see ``Cell``.
        squares: the sum of the squared ratings.
    """

    def __init__(
        self,
        ratings: DataFrame,
        start: Callable[[DataFrame], DataFrame],
        losses: Sequence[Loss],
    ):
        spark = ratings.sparkSession
        limits = Limits.of(ratings.sparkSession)
        side_stats = run_concurrently(
            spark, *(partial(_count_ratings, ratings, key) for key in PAIR_KEY)
        )
        counts, n_ids, max_ratings, (n_ratings, _), (self.squares, _) = zip(
            *side_stats, strict=True
        )
        n_sums = sum(loss.n_sums for loss in losses)
        solver_rows = max(limits.task_sum_bytes // (8 * n_sums), 1)
        cell_size = min(limits.tile_rows, solver_rows)
        n_cores = spark.sparkContext.defaultParallelism
        parallelism = min(n_cores, n_ratings * n_sums // _MIN_TERMS_PER_TASK)
        n_cells = max(1, parallelism, math.ceil(n_ratings / cell_size))

        self.grid = Grid.cheapest(
            n_cells, n_ids, max_ratings, cell_size, solver_rows, n_cores
        )
        self._models = StackedModels(losses, n_ids)
        shuffle_threshold = max(
            _ROWS_PER_RATING * n_ratings, _ROWS_PER_MOVIE * n_ids[MOVIES], cell_size
        )
        if self.grid.n_rows > shuffle_threshold:
            self.grid, striped_ratings = _partition_by_community(
                ratings, self.grid, counts, n_ratings
            )
            self.cells = _materialize_cells(striped_ratings, self.grid, counts)
            release_checkpoint(striped_ratings)
        else:
            self.cells = _materialize_cells(ratings, self.grid, counts)
        self._start = start(counts[MOVIES].select("movie_id"))
        self._stored: list[DataFrame] = []

    def sweeps(self, keep: int | None = None) -> Iterator[ALSIteration]:
        """Yield checkpointed iterations. The latest ``keep`` stay readable, or all by default."""
        if keep is not None and keep < 1:
            raise ValueError("at least the newest iteration must be kept")
        retained, self._stored = deque(), []
        movie_messages, grams = self._settle(self._opening())
        while True:
            build_user_messages, movie_sums, user_grams = self._refit_users(
                movie_messages, grams
            )
            (vectors, *intermediate), self._stored = self._stored, []
            solve = partial(self._models.solve, side=MOVIES, grams=user_grams)
            movie_messages, grams = self._settle(
                self._at_solvers(movie_sums, MOVIES, solve)
            )
            # When users are solved in place, intermediate checkpoints hold only the movies' sums.
            expired, required = (
                (intermediate, []) if self.grid.users_in_place else ([], intermediate)
            )
            retained.append([vectors, *required])
            if keep is not None and len(retained) > keep:
                expired = expired + retained.popleft()
            for messages in expired:
                release_checkpoint(messages)
            side_grams = map(Gram, user_grams + grams, self._models.n_ids)
            builders = build_user_messages, partial(movie_messages.select, "*")
            yield ALSIteration(builders, tuple(side_grams), self.grid.users_in_place)

    def _refit_users(self, movie_messages: DataFrame, grams: np.ndarray) -> tuple:
        """Return the users' message builder, the movies' partial sums and the users' Gram so far."""
        models = self._models
        if not self.grid.users_in_place:
            user_sums = self._at_cells(
                movie_messages, partial(models.add_up, side=USERS)
            )
            solve = partial(models.solve, side=USERS, grams=grams)
            user_messages, grams = self._settle(
                self._at_solvers(user_sums, USERS, solve)
            )
            movie_sums = self._at_cells(
                user_messages, partial(models.add_up, side=MOVIES)
            )
            return partial(user_messages.select, "*"), movie_sums, grams
        # The users' vectors are neither shuffled nor stored; they are recomputed on demand.
        recompute_users = partial(
            self._at_cells, movie_messages, partial(models.solve_in_place, grams=grams)
        )
        movie_sums = self._at_cells(
            movie_messages, partial(models.there_and_back, grams=grams)
        )
        if self.grid.n_solvers(MOVIES) > 1 or self.grid.n_cells > FAN_IN:
            return recompute_users, *self._settle(movie_sums)
        # The reduction tree has one level, so the single solver can act as its root.
        return recompute_users, movie_sums, models.no_grams

    def _opening(self) -> DataFrame:
        """Build the messages that send the initial movie vectors to the cells."""

        def request_vectors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_pylist()):
                yield from write_letters(
                    build_solver_messages(Cell.load(**row), MOVIES)
                ).to_batches()

        def send_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                ids, vectors = batch["movie_id"].to_numpy(), arrays.to_matrix(
                    batch["features"]
                )
                groups = arrays.group_indices_by_value(batch["to"].to_numpy()).items()
                messages = (
                    Message(solver, VECTORS, ids[indices], vectors[indices])
                    for solver, indices in groups
                )
                yield from write_letters(messages).to_batches()

        initial_vectors = self._start.select(
            "movie_id", "features", self.grid.solver(MOVIES).alias("to")
        )
        messages = self.cells.mapInArrow(request_vectors, MESSAGE_SCHEMA).union(
            initial_vectors.mapInArrow(send_vectors, MESSAGE_SCHEMA)
        )
        return self._at_solvers(messages, MOVIES, self._models.start)

    def _at_cells(
        self,
        messages: DataFrame,
        step: Callable,
        writer: Callable[[Iterable[Message]], pa.Table] = write_letters,
        schema: str = MESSAGE_SCHEMA,
    ) -> DataFrame:
        def process_cell(cells: pa.Table, received: pa.Table) -> pa.Table:
            (cell,) = cells.to_pylist()
            return writer(step(Cell.load(**cell), read_messages(received.to_batches())))

        messages_by_cell = messages.filter("to >= 0").groupBy("to")
        return (
            self.cells.groupBy("address")
            .cogroup(messages_by_cell)
            .applyInArrow(process_cell, schema)
        )

    def _at_solvers(self, messages: DataFrame, side: int, step: Callable) -> DataFrame:
        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if received := read_messages(batches):
                yield from stream_messages(step(received))

        return messages.repartitionById(self.grid.n_solvers(side), "to").mapInArrow(
            process_partition, MESSAGE_SCHEMA
        )

    def _settle(self, messages: DataFrame) -> tuple[DataFrame, np.ndarray]:
        """Checkpoint messages; return the non-Gram messages and the sum of the partial Grams."""
        n_partitions = max(map(self.grid.n_solvers, (USERS, MOVIES)))
        zeros = self._models.no_grams
        collect_partials_sql = f"collect_list(if(to = {GRAMS} AND sender < {FAN_IN}, (sender, share), NULL))"
        messages, partials = checkpoint_with(messages, collect_partials_sql)
        self._stored.append(messages)
        if n_partitions <= FAN_IN:
            total = sum_partials_locally(partials)
        else:
            partials = messages.filter(f"to = {GRAMS}").selectExpr(
                "sender AS place", "share"
            )
            total = tree_sum(partials, n_partitions)
        return messages.filter(f"to <> {GRAMS}"), (zeros.ravel() + total).reshape(
            zeros.shape
        )


def _count_ratings(ratings: DataFrame, key: str) -> tuple:
    """Return rating counts per id, the number of ids, max and total count, and sum of squares."""
    counts = ratings.groupBy(key).agg(
        F.expr("count(*) n"), F.expr("sum(rating * rating) squares")
    )
    totals = (f"coalesce({total}, 0)" for total in ("max(n)", "sum(n)", "sum(squares)"))
    return checkpoint_with(counts, "count(*)", *totals)


def _partition_by_community(
    ratings: DataFrame, hash_grid: Grid, counts: Sequence[DataFrame], n_ratings: int
) -> tuple[Grid, DataFrame]:
    """Return the grid to use and the ratings with a ``stripe`` column.

    A community-based grid replaces ``hash_grid`` only if it substantially reduces the shuffle.
    """
    n_cells = hash_grid.n_cells
    stripes = assign_community_stripes(ratings, *counts, n_cells, n_ratings)
    striped_ratings, n_community_replicas, n_hash_replicas = checkpoint_with(
        lookup_join(
            ratings.select(RATING_COLUMNS),
            broadcast_if_small(stripes, hash_grid.n_ids[USERS]),
            "user_id",
        ),
        "approx_count_distinct(xxhash64(movie_id, stripe))",
        f"approx_count_distinct(xxhash64(movie_id, pmod(xxhash64(user_id), {n_cells})))",
    )
    community_grid = hash_grid._replace(
        n_stripes=(n_cells, 1), cell_movies=math.ceil(n_community_replicas / n_cells)
    )
    reduces_shuffle = (
        2 * n_community_replicas < n_hash_replicas
        and community_grid.traffic < hash_grid.traffic
    )
    return community_grid if reduces_shuffle else hash_grid, striped_ratings


def _materialize_cells(
    ratings: DataFrame, grid: Grid, counts: Sequence[DataFrame]
) -> DataFrame:
    """Write (address, packed) for each non-empty cell. A side has fewer hot ids than stripes."""
    bucket_keys = generate_balanced_bucket_keys(ratings.sparkSession, grid.n_cells)
    hot_ids = [[], []]
    for side in (USERS, MOVIES):
        if grid.most_ratings[side] > (hot_threshold := grid.hot_above(side)):
            hot_ids[side] = [
                row[0] for row in counts[side].filter(f"n > {hot_threshold}").collect()
            ]

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            table = pa.Table.from_batches(batches)
            bucket_key = bucket_keys[[table["cell"][0].as_py()]]
            yield pa.record_batch(
                {"address": bucket_key, "packed": [serialize_cell(table)]}
            )

    solver_columns = grid.solver(USERS).alias("user_solver"), grid.solver(MOVIES).alias(
        "movie_solver"
    )
    assigned_ratings = ratings.select(
        *RATING_COLUMNS, *solver_columns, grid.cell(hot_ids).alias("cell")
    )
    cells = assigned_ratings.repartitionById(grid.n_cells, "cell")
    return write_bucketed(
        cells.mapInArrow(serialize_partition, "address int, packed binary"),
        "address",
        grid.n_cells,
    )
