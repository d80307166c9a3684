"""Command-line interface: ``python -m tastemesh COMMAND ...``, or ``spark-submit __main__.py``."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tastemesh.jobs import (
    comparison,
    matrix_reports,
    neighbour_reports,
    publishing,
    training,
)
from tastemesh.operators.losses import AllCells
from tastemesh.operators.ratings import get_latest_ratings
from tastemesh.plans import (
    evaluation,
    factorisation,
    ingestion,
    profiling,
    recommendations,
    similarity,
    streams,
    vectors,
)
from tastemesh.settings import (
    ITERATIONS,
    TOP_N,
    NEIGHBOURHOOD_SIZES,
    N_NEIGHBOURS,
    RANK,
    REGULARISATION,
    SESSION_SETTINGS,
)
from tastemesh.sources.csv_files import deduplicate_rating_lines, parse_ratings
from tastemesh.sources.text import is_parquet_table, read_lines
from tastemesh.sources.versions import VersionedDirectory
from tastemesh.sources.workspace import checkpoint, new_scratch_path

_PLAN_MODULES = (
    ingestion,
    profiling,
    similarity,
    recommendations,
    evaluation,
    factorisation,
    vectors,
    streams,
)
_RATINGS_CSV_HELP = "CSV lines that begin with user, movie and rating"
_RATINGS_HELP = f"{_RATINGS_CSV_HELP}, or a .parquet log of ratings"
_MOVIES_HELP = "CSV lines that begin with movie and title"
_MATRIX_HELP = (
    "dense CSV without a header: a line for each user, a field for each movie"
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print its output directory."""
    args = _build_parser().parse_args(argv)
    builder = SparkSession.builder.appName(f"tastemesh {args.command}")
    spark = builder.config(map=SESSION_SETTINGS).getOrCreate()
    args.output = args.output or new_scratch_path(spark, args.command)
    args.run(spark, args)
    print(VersionedDirectory(spark, args.output).latest())


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions in ``tastemesh.plans``, keyed by name."""
    return {
        name: query
        for module in _PLAN_MODULES
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def _recommend(spark, args):
    """Recommend titles to each user from their most similar users."""
    paths = args.ratings, args.movies, args.output
    neighbour_reports.recommend_from_files(
        spark, *paths, args.users, args.unseen, args.k, args.length, args.sizes
    )


def _compare(spark, args):
    """Train both recommenders on one split, and report their errors and each user's two lists."""
    paths = args.ratings, args.movies, args.output
    comparison.compare_recommenders(spark, *paths, args.k, args.length, args.sizes)


def _evaluate(spark, args):
    """Report the neighbour model's hold-out errors by neighbourhood size."""
    neighbour_reports.evaluate_file(spark, args.ratings, args.output, args.sizes)


def _publish(spark, args):
    """Fit and store the neighbour model."""
    publishing.publish_model(_read_ratings(spark, args.ratings), args.output, args.k)


def _refresh(spark, args):
    """Bring the neighbour model in the output folder up to date with changes."""
    publishing.refresh_model(spark.read.parquet(args.changes), args.output)


def _export_matrix(spark, args):
    """Write ratings as a dense matrix file, with maps from its positions to their ids."""
    matrix_reports.export_matrix(_read_ratings(spark, args.ratings), args.output)


def _factorise_matrix(spark, args):
    """Factorise a matrix file, and report each user's best movie and the training error."""
    matrix_reports.recommend_from_matrix(
        spark, args.matrix, args.output, *_get_training_config(args)
    )


def _factorise_ratings(spark, args):
    """Run export-matrix and factorise-matrix in one go, and report under the real ids."""
    ratings = _read_ratings(spark, args.ratings)
    matrix_reports.recommend_through_matrix(
        ratings, args.output, *_get_training_config(args)
    )


def _train(spark, args):
    """Factorise sparse ratings of any size, continuing from whatever the output folder holds."""
    ratings = _read_ratings(spark, args.ratings)
    training.train_resumably(ratings, args.output, *_get_training_config(args))


def _query(spark, args):
    """Run a ready-made query on a folder of tables, and store its result."""
    result_df = get_builtin_queries()[args.name](spark, args.data_dir)
    VersionedDirectory(spark, args.output).write_table(result_df)


def _get_training_config(args) -> tuple[AllCells, int]:
    return AllCells(args.rank, args.reg), args.iterations


def _read_ratings(spark: SparkSession, path: str) -> DataFrame:
    if is_parquet_table(path):
        return checkpoint(get_latest_ratings(spark.read.parquet(path)))
    return checkpoint(deduplicate_rating_lines(parse_ratings(read_lines(spark, path))))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tastemesh", description="Collaborative filtering on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        command_name: str, handler: Callable, **inputs: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            command_name, help=handler.__doc__, description=handler.__doc__
        )
        for arg_name, help_text in inputs.items():
            subparser.add_argument(arg_name, help=help_text)
        subparser.add_argument(
            "--output", help="folder for the results; default: a new shared one"
        )
        subparser.set_defaults(run=handler)
        return subparser

    recommend = add_command(
        "recommend", _recommend, ratings=_RATINGS_CSV_HELP, movies=_MOVIES_HELP
    )
    recommend.add_argument(
        "--users",
        type=int,
        nargs="+",
        default=neighbour_reports.REPORTED_USERS,
        help="whose titles the report shows",
    )
    recommend.add_argument(
        "--unseen", action="store_true", help="leave out movies already rated"
    )
    compare = add_command(
        "compare", _compare, ratings=_RATINGS_CSV_HELP, movies=_MOVIES_HELP
    )
    evaluate = add_command("evaluate", _evaluate, ratings=_RATINGS_CSV_HELP)
    publish = add_command("publish", _publish, ratings=_RATINGS_HELP)
    for command_parser in (recommend, compare, publish):
        command_parser.add_argument(
            "--k", type=int, default=N_NEIGHBOURS, help="neighbours of each user"
        )
    for command_parser in (recommend, compare):
        command_parser.add_argument(
            "--length", type=int, default=TOP_N, help="movies in each list"
        )
    for command_parser in (recommend, compare, evaluate):
        command_parser.add_argument(
            "--sizes",
            type=int,
            nargs="+",
            default=NEIGHBOURHOOD_SIZES,
            help="the neighbourhood sizes to report errors for",
        )
    add_command("refresh", _refresh, changes="a .parquet feed of rating changes")
    add_command("export-matrix", _export_matrix, ratings=_RATINGS_HELP)
    for command_parser in (
        add_command("factorise-matrix", _factorise_matrix, matrix=_MATRIX_HELP),
        add_command("factorise-ratings", _factorise_ratings, ratings=_RATINGS_HELP),
        add_command("train", _train, ratings=_RATINGS_HELP),
    ):
        command_parser.add_argument("--rank", type=int, default=RANK)
        command_parser.add_argument("--reg", type=float, default=REGULARISATION)
        command_parser.add_argument("--iterations", type=int, default=ITERATIONS)
    query = add_command("query", _query)
    query.add_argument(
        "name", choices=get_builtin_queries(), metavar="name", help="%(choices)s"
    )
    query.add_argument("data_dir", help="folder of the Parquet tables")
    return parser
