"""Dense matrix files: one line per user, one field per movie, and 0 for unrated."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemesh.functions.parsing import parse_cells
from tastemesh.operators.keyed import lookup_join
from tastemesh.operators.numbering import with_row_number
from tastemesh.sources.text import read_counted_lines, write_lines
from tastemesh.sources.versions import write_table
from tastemesh.sources.workspace import checkpoint

MATRIX_KEY = "line_offset"


@dataclass(frozen=True)
class DenseMatrix:
    """The valid lines of a matrix file: those with only finite numbers and the most common width.

    Ids are 1-based positions. A rejected line leaves a gap in the user ids.

    Attributes:
        rows: (user_id, cells) of the valid lines.
        width: the number of movies.
    """

    rows: DataFrame
    width: int

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "DenseMatrix":
        """Parse a headerless CSV file and infer its shape."""
        lines = read_counted_lines(spark, path, MATRIX_KEY)
        cells = parse_cells(F.col("line")).alias("cells")
        parsed = checkpoint(lines.select(F.col("line_no").alias("user_id"), cells))
        width = get_most_common_width(
            parsed.select(F.array_size("cells").alias("width"))
        )
        return cls(parsed.filter(F.array_size("cells") == width), width)

    def user_ids(self) -> DataFrame:
        """Return the user id of every valid row, including all-zero rows."""
        return self.rows.select("user_id")

    def movie_ids(self) -> DataFrame:
        """Return the movie id of every column, including all-zero columns."""
        return self.rows.sparkSession.range(1, self.width + 1).toDF("movie_id")

    def ratings(self) -> DataFrame:
        """Return (user_id, movie_id, rating) for the non-zero cells."""
        return self._cells().filter("rating != 0")

    def ratings_with_shape(self) -> DataFrame:
        """Return ``ratings`` plus the zeros in the first row and column, so every id appears."""
        first_user_id = self.rows.agg(F.min("user_id")).first()[0]
        in_first_row_or_col = (F.col("movie_id") == 1) | (
            F.col("user_id") == first_user_id
        )
        return self._cells().filter((F.col("rating") != 0) | in_first_row_or_col)

    def _cells(self) -> DataFrame:
        cells = self.rows.selectExpr("user_id", "posexplode(cells) AS (place, rating)")
        return cells.selectExpr("user_id", "place + 1L AS movie_id", "rating")


def get_most_common_width(lines: DataFrame) -> int:
    """Return the most common non-null ``width`` (the largest on a tie), or 0 if there is none."""
    counts = lines.filter("width IS NOT NULL").groupBy("width").count()
    most_common = counts.orderBy(F.desc("count"), F.desc("width")).first()
    return most_common["width"] if most_common else 0


@dataclass(frozen=True)
class MatrixExport:
    """A directory with a matrix file and lookup tables from its positions to the original ids."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(cls, ratings: DataFrame, output_dir: str) -> "MatrixExport":
        """Export stored or checkpointed ratings, with users and movies in ascending id order."""
        spark = ratings.sparkSession
        column_index = with_row_number(
            ratings.select("movie_id").distinct(), ["movie_id"], "column_no"
        )
        width = column_index.count()
        cells = F.expr(
            "sort_array(collect_list(struct(int(column_no) AS no, rating))) AS cells"
        )
        user_rows = (
            lookup_join(ratings, column_index, "movie_id").groupBy("user_id").agg(cells)
        )
        user_rows = with_row_number(user_rows, ["user_id"], "row_no")
        line_expr = f"""
            array_join(
                transform(cells, (cell, i) ->
                    repeat('0,', cell.no - coalesce(get(cells, i - 1).no, 0) - 1) || cell.rating),
                ',')
            || repeat(',0', {width} - element_at(cells, -1).no) AS line"""
        write_lines(user_rows.selectExpr(line_expr), f"{output_dir}/matrix")
        write_table(user_rows.select("row_no", "user_id"), f"{output_dir}/rows")
        write_table(column_index, f"{output_dir}/columns")
        return cls(spark, output_dir)

    def matrix(self) -> DenseMatrix:
        """Read the exported matrix back from its text files."""
        return DenseMatrix.read(self.spark, f"{self.folder}/matrix")

    def rows(self) -> DataFrame:
        """Read the (row_no, user_id) lookup table."""
        return self.spark.read.schema("row_no long, user_id long").parquet(
            f"{self.folder}/rows"
        )

    def columns(self) -> DataFrame:
        """Read the (column_no, movie_id) lookup table."""
        reader = self.spark.read.schema("column_no long, movie_id long")
        return reader.parquet(f"{self.folder}/columns")

    def with_real_ids(self, df: DataFrame) -> DataFrame:
        """Map the matrix positions in ``user_id`` and ``movie_id`` back to the original ids."""
        renamed = df.withColumnsRenamed({"user_id": "row_no", "movie_id": "column_no"})
        joined = lookup_join(
            lookup_join(renamed, self.rows(), "row_no"), self.columns(), "column_no"
        )
        return joined.select(df.columns)
