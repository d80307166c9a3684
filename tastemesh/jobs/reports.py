"""Format, parse and write the lines of text reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemesh.operators.keyed import stack
from tastemesh.sources.text import write_lines

# Report line templates. The trailing space in BEST_MOVIE_TEMPLATE is intentional.
BEST_MOVIE_TEMPLATE = (
    "The movie predicted for user_id %d: for movie_id %d: Predicted rating is %s "
)
ITERATION_RMSE_TEMPLATE = "RMSE after iteration %d: %s"
MEAN_RMSE_TEMPLATE = "Mean RMSE: %s"
VALIDATION_ERROR_TEMPLATE = "Validation %s with %d neighbours: %s"
COUNT_TEMPLATE = "Loaded %s: %d"


def with_best_movie_line(recommendations: DataFrame) -> DataFrame:
    """Add a ``line`` column reporting each user's best movie and its score to six decimals."""
    score = F.regexp_replace(F.format_string("%.6f", "score"), r"^-(?=0\.0+$)", "")
    return recommendations.withColumn(
        "line", F.format_string(BEST_MOVIE_TEMPLATE, "user_id", "movie_id", score)
    )


def format_title_lines(ranked_titles: DataFrame) -> DataFrame:
    """Return (user_id, line), where a line is the id, a tab and a JSON array of titles by rank.

    JSON keeps any title on one line, and distinguishes a null title from an empty one.
    """
    return _format_json_lines(ranked_titles, F.col("title"))


def format_scored_title_lines(ranked_titles: DataFrame) -> DataFrame:
    """Like ``format_title_lines``, but each entry is an object with movie id, title and score."""
    return _format_json_lines(ranked_titles, F.struct("movie_id", "title", "score"))


def _format_json_lines(ranked_df: DataFrame, entry: Column) -> DataFrame:
    entries = F.sort_array(F.collect_list(F.struct("rank", entry.alias("entry"))))[
        "entry"
    ]
    entries_json = F.to_json(entries, {"ignoreNullFields": "false"})
    line = F.concat_ws("\t", F.col("user_id").cast("string"), entries_json)
    return ranked_df.groupBy("user_id").agg(line.alias("line"))


def parse_title_lines(lines: DataFrame) -> DataFrame:
    """Parse the output of ``format_title_lines`` into (user_id, titles, line)."""
    fields = F.split("line", "\t", 2)
    titles = F.from_json(fields[1], "array<string>")
    return lines.select(
        fields[0].cast("long").alias("user_id"), titles.alias("titles"), "line"
    )


def build_section(
    df: DataFrame, sort_key: Column | str, line: Column | str
) -> DataFrame:
    """Build a summary section with columns (order, line)."""
    return df.select(sort_key, line).toDF("order", "line")


def build_count_section(df: DataFrame, name: str, weight_expr: str = "1") -> DataFrame:
    """Build a one-line section with the row count, weighted by a SQL expression."""
    count = F.expr(f"coalesce(sum({weight_expr}), 0)")
    return build_section(
        df, F.lit(0), F.format_string(COUNT_TEMPLATE, F.lit(name), count)
    )


def build_validation_sections(curve: DataFrame) -> list[DataFrame]:
    """Build an RMSE section and an MAE section, each with one line per neighbourhood size."""
    return [
        build_section(
            curve,
            "k",
            F.format_string(
                VALIDATION_ERROR_TEMPLATE, F.lit(metric.upper()), "k", metric
            ),
        )
        for metric in ("rmse", "mae")
    ]


def build_training_sections(curve: DataFrame) -> list[DataFrame]:
    """Build a section with the RMSE of each iteration, followed by one with the mean RMSE."""
    return [
        build_section(
            curve,
            "iteration",
            F.format_string(ITERATION_RMSE_TEMPLATE, "iteration", "rmse"),
        ),
        build_section(
            curve, F.lit(0), F.format_string(MEAN_RMSE_TEMPLATE, F.avg("rmse"))
        ),
    ]


def write_summary(sections: Sequence[DataFrame], path: str) -> None:
    """Write the sections in order to a single text file. Intended for a few short sections."""
    lines = stack([df.withColumn("section", F.lit(i)) for i, df in enumerate(sections)])
    write_lines(lines.repartition(1).sortWithinPartitions("section", "order"), path)
