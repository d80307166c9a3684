"""Collect the lines that the loaders reject, each with a rejection reason."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemesh.functions.parsing import is_blank, parse_cells, parse_movie, parse_rating
from tastemesh.sources.csv_files import filter_unparsed_lines
from tastemesh.sources.matrix_files import get_most_common_width
from tastemesh.sources.workspace import checkpoint


def get_rejected_rating_lines(lines: DataFrame) -> DataFrame:
    """Return (line_key, reason, line) for a ratings file's blank, header and malformed lines."""
    return _get_rejected_csv_lines(lines, parse_rating(F.col("line")))


def get_rejected_movie_lines(lines: DataFrame) -> DataFrame:
    """Return (line_key, reason, line) for a movies file's blank, header and malformed lines."""
    return _get_rejected_csv_lines(lines, parse_movie(F.col("line")))


def get_rejected_matrix_lines(lines: DataFrame) -> DataFrame:
    """Return (line_key, reason, line) for a matrix file's blank, ragged and malformed lines."""
    with_width = checkpoint(
        lines.withColumn("width", F.array_size(parse_cells(F.col("line"))))
    )
    rejected = with_width.filter(
        ~F.col("width").eqNullSafe(get_most_common_width(with_width))
    )
    return _with_rejection_reason(rejected, "ragged", F.col("width").isNotNull())


def _get_rejected_csv_lines(lines: DataFrame, record: Column) -> DataFrame:
    header = lines.orderBy("line_no").limit(1).select("line").scalar()
    return _with_rejection_reason(
        filter_unparsed_lines(lines, record), "header", F.col("line") == header
    )


def _with_rejection_reason(
    rejected: DataFrame, label: str, condition: Column
) -> DataFrame:
    reason = (
        F.when(is_blank(F.col("line")), "blank")
        .when(condition, label)
        .otherwise("malformed")
    )
    return rejected.select(
        F.col("line_no").alias("line_key"), reason.alias("reason"), "line"
    )
