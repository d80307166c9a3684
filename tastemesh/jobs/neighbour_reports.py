"""End-to-end neighbour model jobs: read CSV files and write error curves and recommendations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemesh.jobs import reports
from tastemesh.operators.neighbours import NeighbourModel
from tastemesh.operators.ratings import holdout_split
from tastemesh.operators.titles import attach_titles
from tastemesh.operators.tuning import compute_error_curve
from tastemesh.parallel import run_concurrently
from tastemesh.settings import TOP_N, NEIGHBOURHOOD_SIZES, N_NEIGHBOURS
from tastemesh.sources.csv_files import (
    deduplicate_rating_lines,
    parse_ratings,
    parse_titles,
)
from tastemesh.sources.text import read_lines, write_lines
from tastemesh.sources.versions import VersionedDirectory, write_table
from tastemesh.sources.workspace import checkpoint

REPORTED_USERS = (3,)


def recommend_from_files(
    spark: SparkSession,
    ratings_path: str,
    movies_path: str,
    output_path: str,
    user_ids: Sequence[int] = REPORTED_USERS,
    unseen_only: bool = False,
    k: int = N_NEIGHBOURS,
    n: int = TOP_N,
    sizes: Sequence[int] = NEIGHBOURHOOD_SIZES,
) -> DataFrame:
    """Recommend ``n`` titles to each user, using ``k`` neighbours fitted on the training split.

    Writes and returns the ``recommendations`` table. Also writes a text ``report`` with the counts
    of loaded ratings and movies, the validation error for the neighbourhood ``sizes``, and the
    titles recommended to ``user_ids``.
    """
    ratings = parse_ratings(read_lines(spark, ratings_path))
    titles = parse_titles(read_lines(spark, movies_path))
    train, validation = holdout_split(
        deduplicate_rating_lines(ratings, F.count("*").alias("n_lines"))
    )
    model = NeighbourModel.fit(train, max(k, *sizes))
    recommendations = attach_titles(
        model.nearest(k).recommend(n, unseen_only).drop("weight", "support"), titles
    )
    with VersionedDirectory(spark, output_path).writing() as version_dir:
        stored_df, curve = run_concurrently(
            spark,
            lambda: write_table(recommendations, f"{version_dir}/recommendations"),
            lambda: checkpoint(compute_error_curve(model, validation, sizes)),
        )
        title_lines = reports.format_title_lines(
            stored_df.filter(F.col("user_id").isin(list(user_ids)))
        )
        sections = [
            reports.build_count_section(train.union(validation), "ratings", "n_lines"),
            reports.build_count_section(titles, "movies"),
            *reports.build_validation_sections(curve),
            reports.build_section(title_lines, "user_id", "line"),
        ]
        reports.write_summary(sections, f"{version_dir}/report")
    return stored_df


def evaluate_file(
    spark: SparkSession,
    ratings_path: str,
    output_path: str,
    sizes: Sequence[int] = NEIGHBOURHOOD_SIZES,
) -> DataFrame:
    """Write a text ``report`` of holdout errors by neighbourhood size; return (k, n, rmse, mae)."""
    train, validation = holdout_split(
        deduplicate_rating_lines(parse_ratings(read_lines(spark, ratings_path)))
    )
    curve = checkpoint(
        compute_error_curve(NeighbourModel.fit(train, max(sizes)), validation, sizes)
    )
    with VersionedDirectory(spark, output_path).writing() as version_dir:
        reports.write_summary(
            reports.build_validation_sections(curve), f"{version_dir}/report"
        )
    return curve


def write_title_report(titled_df: DataFrame, output_path: str) -> DataFrame:
    """Write one line of titles per user, then read it back and return (user_id, titles, line)."""
    spark = titled_df.sparkSession
    with VersionedDirectory(spark, output_path).writing() as version_dir:
        write_lines(reports.format_title_lines(titled_df), version_dir)
    return reports.parse_title_lines(spark.read.text(version_dir).toDF("line"))
