"""Long-running ALS training jobs: resumable, warm-started, or run to convergence."""

from dataclasses import asdict
from itertools import islice
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemesh.operators.als import ALSFit, iterate_als, fit_als
from tastemesh.operators.factors import random_vectors, lookup_vectors
from tastemesh.operators.keyed import compute_table_fingerprint
from tastemesh.operators.losses import AllCells
from tastemesh.operators.ratings import RATING_COLUMNS
from tastemesh.settings import ITERATIONS
from tastemesh.sources.tables import SCHEMAS, create_small_df
from tastemesh.sources.versions import VersionedDirectory

_CURVE_SCHEMA = "iteration int, run_no int, rmse double, objective double"


def train_resumably(
    ratings: DataFrame,
    output: str,
    loss: AllCells = AllCells(),
    iterations: int = ITERATIONS,
    stop_after: int | None = None,
) -> DataFrame:
    """Train up to ``iterations``, resuming from the last complete iteration saved in ``output``.

    Each iteration is saved as a version with the same number, containing its ``user_factors``,
    its ``movie_factors`` and the training ``curve`` so far.

    Args:
        ratings: training ratings, which should be stored or checkpointed.
        stop_after: stop this run early, after the given iteration.

    Returns:
        The saved training curve: (iteration, run_no, rmse, objective).

    Raises:
        ValueError: if the model in ``output`` was trained on different ratings or a different loss.
    """
    spark = ratings.sparkSession
    output_dir = VersionedDirectory(spark, output)
    metadata = {
        "ratings": compute_table_fingerprint(ratings.select(RATING_COLUMNS)),
        **asdict(loss),
    }
    curve, initializer = [], random_vectors
    if output_dir.versions():
        saved_metadata = output_dir.notes(output_dir.latest())
        if mismatches := [
            f"{key} {value}" for key, value in metadata.items() - saved_metadata.items()
        ]:
            raise ValueError(
                f"the training in {output} cannot go on with {', '.join(mismatches)}"
            )
        curve = sorted(read_curve(spark, output).collect())
        initializer = _make_warm_start_initializer(
            read_factors(spark, output, "movie"), loss.rank
        )
    run_no = curve[-1].run_no + 1 if curve else 1
    last_iteration = iterations if stop_after is None else min(stop_after, iterations)

    fits = iterate_als(ratings, loss, initializer, keep=1)
    for iteration, fit in zip(range(len(curve) + 1, last_iteration + 1), fits):
        curve.append((iteration, run_no, fit.error.rmse, fit.error.objective))
        tables = {"user_factors": fit.users(), "movie_factors": fit.movies()}
        tables["curve"] = create_small_df(spark, curve, _CURVE_SCHEMA)
        output_dir.write_tables(tables, iteration, metadata)
    return read_curve(spark, output)


def retrain(
    ratings: DataFrame,
    movie_factors: DataFrame,
    output: str,
    loss: AllCells = AllCells(),
    iterations: int = 3,
) -> DataFrame:
    """Warm-start a short training run from ``movie_factors`` and save the result as a new version.

    Movies without a factor vector are initialised to zeros. Returns the new movie factors.
    """
    fit = fit_als(
        ratings,
        loss,
        iterations,
        _make_warm_start_initializer(movie_factors, loss.rank),
    )
    tables = {"user_factors": fit.users(), "movie_factors": fit.movies()}
    return VersionedDirectory(ratings.sparkSession, output).write_tables(tables)[
        "movie_factors"
    ]


def train_with_curve(
    ratings: DataFrame, loss: AllCells = AllCells(), iterations: int = ITERATIONS
) -> tuple[ALSFit, DataFrame]:
    """Train for a fixed number of iterations.

    Returns the final fit and the training curve (iteration, rmse, mean_rmse).
    """
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    rmse_values = []
    for fit in islice(iterate_als(ratings, loss, keep=1), iterations):
        rmse_values.append(fit.error.rmse)
    mean_rmse = None if None in rmse_values else fmean(rmse_values)
    rows = [
        (iteration, rmse, mean_rmse) for iteration, rmse in enumerate(rmse_values, 1)
    ]
    schema = "iteration int, rmse double, mean_rmse double"
    return fit, create_small_df(ratings.sparkSession, rows, schema)


def train_until_converged(
    ratings: DataFrame,
    loss: AllCells = AllCells(),
    tolerance: float = 1e-4,
    max_iterations: int = 100,
) -> tuple[ALSFit, DataFrame]:
    """Train until the absolute change in RMSE between iterations is below ``tolerance``.

    Returns the final fit and the training curve (iteration, rmse, converged).
    """
    curve, previous_rmse = [], None
    for iteration, fit in enumerate(
        islice(iterate_als(ratings, loss, keep=1), max_iterations), 1
    ):
        rmse = fit.error.rmse
        converged = previous_rmse is not None and abs(rmse - previous_rmse) < tolerance
        curve.append((iteration, rmse, converged))
        if converged or rmse is None:
            break
        previous_rmse = rmse
    schema = "iteration int, rmse double, converged boolean"
    return fit, create_small_df(ratings.sparkSession, curve, schema)


def read_curve(spark: SparkSession, output: str) -> DataFrame:
    """Read the training curve saved with the last complete iteration."""
    return spark.read.schema(_CURVE_SCHEMA).parquet(
        f"{VersionedDirectory(spark, output).latest()}/curve"
    )


def read_factors(spark: SparkSession, output: str, side: str) -> DataFrame:
    """Read the latest saved factors for ``side``, either ``user`` or ``movie``."""
    version_path = VersionedDirectory(spark, output).latest()
    return spark.read.schema(SCHEMAS[f"{side}_vectors"]).parquet(
        f"{version_path}/{side}_factors"
    )


def _make_warm_start_initializer(movie_factors: DataFrame, rank: int):
    if not movie_factors.filter(F.size("features") != rank).isEmpty():
        raise ValueError(f"the movie vectors to continue from are not of rank {rank}")
    return lambda ids, _: lookup_vectors(ids, movie_factors, rank)
