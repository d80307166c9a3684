"""Compare the neighbour and ALS recommenders on the same holdout split of the raw files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastemesh.jobs import reports
from tastemesh.jobs.training import train_with_curve
from tastemesh.operators.keyed import union_with_labels
from tastemesh.operators.neighbours import NeighbourModel
from tastemesh.operators.ratings import PAIR_KEY, holdout_split
from tastemesh.operators.retrieval import top_movies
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

_OUTPUT_COLUMNS = (
    "user_id",
    "model",
    "rank",
    "movie_id",
    "score",
    "title",
    "held_out_rating",
    "in_both",
)


def compare_recommenders(
    spark: SparkSession,
    ratings_path: str,
    movies_path: str,
    output_path: str,
    k: int = N_NEIGHBOURS,
    n: int = TOP_N,
    sizes: Sequence[int] = NEIGHBOURHOOD_SIZES,
) -> DataFrame:
    """Train both models on the training split and recommend the top ``n`` unseen movies with each.

    Writes and returns the ``lists`` table, which includes each recommendation's held-out rating and
    whether both models produced it. Also writes the text reports ``neighbours-errors`` (by
    neighbourhood size), ``als-errors`` (by iteration), and ``neighbours-lists`` and ``als-lists``
    (sorted by user).
    """
    train, validation = holdout_split(
        deduplicate_rating_lines(parse_ratings(read_lines(spark, ratings_path)))
    )

    def run_neighbour_model() -> DataFrame:
        model = NeighbourModel.fit(train, max(k, *sizes))
        curve = checkpoint(compute_error_curve(model, validation, sizes))
        reports.write_summary(
            reports.build_validation_sections(curve), f"{version_dir}/neighbours-errors"
        )
        return checkpoint(
            model.nearest(k).recommend(n, unseen=True).drop("weight", "support")
        )

    def run_als_model() -> DataFrame:
        fit, curve = train_with_curve(train)
        reports.write_summary(
            reports.build_training_sections(curve), f"{version_dir}/als-errors"
        )
        return checkpoint(top_movies(fit.users(), fit.movies(), train, n))

    with VersionedDirectory(spark, output_path).writing() as version_dir:
        results = dict(
            zip(
                ("neighbours", "als"),
                run_concurrently(spark, run_neighbour_model, run_als_model),
            )
        )
        recommendations = (
            union_with_labels("model", results)
            .withColumn(
                "in_both",
                F.count("*").over(Window.partitionBy(PAIR_KEY)) == len(results),
            )
            .join(
                validation.withColumnRenamed("rating", "held_out_rating"),
                PAIR_KEY,
                "left",
            )
        )
        titled_df = attach_titles(
            recommendations, parse_titles(read_lines(spark, movies_path))
        )
        stored_df = write_table(
            titled_df.select(*_OUTPUT_COLUMNS), f"{version_dir}/lists"
        )
        for model_name in results:
            lines = reports.format_scored_title_lines(
                stored_df.filter(F.col("model") == model_name)
            )
            write_lines(lines.orderBy("user_id"), f"{version_dir}/{model_name}-lists")
    return stored_df
