"""Alternating least squares (ALS): each iteration updates user factors, then movie factors."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, islice, pairwise, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.functions.letters import MOVIES, USERS
from tastemesh.operators.factors import ReconstructionEvaluator, random_vectors
from tastemesh.operators.losses import AllCells, Gram, Loss
from tastemesh.operators.rating_blocks import RatingBlocks
from tastemesh.settings import ITERATIONS

FactorInitializer = Callable[[DataFrame, int], DataFrame]


@dataclass(frozen=True)
class ALSFit:
    """The factorisation after one ALS iteration. Its factor tables are built lazily."""

    users: Callable[[], DataFrame]
    movies: Callable[[], DataFrame]
    loss: Loss
    user_gram: Gram
    movie_gram: Gram
    rating_squares: float

    @property
    def error(self) -> ReconstructionEvaluator:
        """Reconstruction error of an ``AllCells`` fit.

        Derived from the normal equations, so it needs no extra pass over the ratings.
        """
        if not isinstance(self.loss, AllCells):
            raise TypeError("only a fit of all cells knows its error")
        normal_matrix = self.user_gram.regularised(self.loss.reg)
        cross_term = float(np.vdot(normal_matrix, self.movie_gram.matrix))
        return ReconstructionEvaluator(
            self.user_gram,
            self.movie_gram,
            self.rating_squares,
            cross_term,
            self.loss.reg,
        )


def iterate_als(
    ratings: DataFrame,
    loss: Loss = AllCells(),
    initializer: FactorInitializer = random_vectors,
    keep: int | None = None,
) -> Iterator[ALSFit]:
    """Run ALS indefinitely, yielding the fit after each iteration.

    Args:
        ratings: stored or checkpointed, with one row per (user, movie) pair. Their ids define the
            matrix, so a user or movie without ratings needs an explicit zero to be included.
        initializer: takes a ``movie_id`` table and a rank, and returns an initial vector per id.
            Users need no initialisation because they are fitted first.
        keep: number of most recent fits whose tables stay readable, which bounds disk usage across
            iterations. By default, all are retained.
    """
    return (fit for (fit,) in _iterate_als_models(ratings, [loss], initializer, keep))


def fit_als(
    ratings: DataFrame,
    loss: Loss = AllCells(),
    iterations: int = ITERATIONS,
    initializer: FactorInitializer = random_vectors,
) -> ALSFit:
    """Return the fit after a fixed number of iterations. See ``iterate_als``."""
    return fit_als_models(ratings, [loss], iterations, initializer)[0]


def fit_als_models(
    ratings: DataFrame,
    losses: Sequence[Loss],
    iterations: int = ITERATIONS,
    initializer: FactorInitializer = random_vectors,
) -> Sequence[ALSFit]:
    """Fit one model per loss, sharing each pass over the ratings between the models."""
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    return next(
        islice(
            _iterate_als_models(ratings, losses, initializer, keep=1),
            iterations - 1,
            None,
        )
    )


def _iterate_als_models(
    ratings: DataFrame,
    losses: Sequence[Loss],
    initializer: FactorInitializer,
    keep: int | None,
) -> Iterator[Sequence[ALSFit]]:
    def initialize_factors(ids: DataFrame) -> DataFrame:
        model_cols = [f"model_{i}" for i in range(len(losses))]
        initial_factors = (
            initializer(ids, loss.rank).toDF("movie_id", name)
            for name, loss in zip(model_cols, losses)
        )
        joined = reduce(lambda a, b: a.join(b, "movie_id"), initial_factors)
        return joined.withColumn("features", F.concat(*model_cols))

    blocks = RatingBlocks(ratings, initialize_factors, losses)
    factor_bounds = pairwise(accumulate((loss.rank for loss in losses), initial=0))
    models = [(loss, slice(*bounds)) for loss, bounds in zip(losses, factor_bounds)]
    for sweep in blocks.sweeps(keep):
        fits = []
        for loss, factor_slice in models:
            table_builders = (
                partial(sweep.vectors, side, factor_slice) for side in (USERS, MOVIES)
            )
            grams = (
                Gram(matrix[factor_slice, factor_slice], n_vectors)
                for matrix, n_vectors in sweep.grams
            )
            fits.append(ALSFit(*table_builders, loss, *grams, blocks.squares))
        # With no ratings, every iteration gives the same result as the first.
        yield from [fits] if sweep.grams[USERS].n_vectors else repeat(fits)
