"""End-to-end ALS jobs: export ratings to a dense matrix file, factorise it and write reports."""

from pyspark.sql import DataFrame, SparkSession

from tastemesh.jobs import reports
from tastemesh.jobs.training import train_with_curve
from tastemesh.operators.als import ALSFit
from tastemesh.operators.losses import AllCells
from tastemesh.operators.retrieval import best_movies
from tastemesh.settings import ITERATIONS
from tastemesh.sources.matrix_files import DenseMatrix, MatrixExport
from tastemesh.sources.text import write_lines
from tastemesh.sources.versions import VersionedDirectory
from tastemesh.sources.workspace import checkpoint


def export_matrix(ratings: DataFrame, output_path: str) -> MatrixExport:
    """Write ratings as a dense text ``matrix``, along with ``rows`` and ``columns`` id mappings."""
    with VersionedDirectory(ratings.sparkSession, output_path).writing() as version_dir:
        return MatrixExport.write(ratings, version_dir)


def report_training(
    spark: SparkSession,
    matrix_path: str,
    output_path: str,
    loss: AllCells = AllCells(),
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Factorise a matrix file and write its ``errors``; return (iteration, rmse, mean_rmse)."""
    _, _, curve = _train_from_matrix(
        DenseMatrix.read(spark, matrix_path), loss, iterations
    )
    with VersionedDirectory(spark, output_path).writing() as version_dir:
        reports.write_summary(
            reports.build_training_sections(curve), f"{version_dir}/errors"
        )
    return curve


def recommend_from_matrix(
    spark: SparkSession,
    matrix_path: str,
    output_path: str,
    loss: AllCells = AllCells(),
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Factorise a matrix file and recommend one movie for each row.

    Writes the text reports ``recommendations`` and ``errors``; returns (user_id, movie_id, score).
    """
    ratings, fit, curve = _train_from_matrix(
        DenseMatrix.read(spark, matrix_path), loss, iterations
    )
    with VersionedDirectory(spark, output_path).writing() as version_dir:
        reports.write_summary(
            reports.build_training_sections(curve), f"{version_dir}/errors"
        )
        return _write_recommendations(
            best_movies(fit.users(), fit.movies(), ratings), version_dir
        ).drop("line")


def recommend_through_matrix(
    ratings: DataFrame,
    output_path: str,
    loss: AllCells = AllCells(),
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Combine ``export_matrix`` and ``recommend_from_matrix``, mapping back to the original ids."""
    with VersionedDirectory(ratings.sparkSession, output_path).writing() as version_dir:
        export = MatrixExport.write(ratings, version_dir)
        matrix_ratings, fit, curve = _train_from_matrix(
            export.matrix(), loss, iterations
        )
        reports.write_summary(
            reports.build_training_sections(curve), f"{version_dir}/errors"
        )
        recommendations = export.with_real_ids(
            best_movies(fit.users(), fit.movies(), matrix_ratings)
        )
        return _write_recommendations(recommendations, version_dir).drop("line")


def report_best_movies(
    user_factors: DataFrame,
    movie_factors: DataFrame,
    ratings: DataFrame,
    output_path: str,
) -> DataFrame:
    """Write ``recommendations`` from the given factors; return (user_id, movie_id, score, line)."""
    with VersionedDirectory(ratings.sparkSession, output_path).writing() as version_dir:
        return _write_recommendations(
            best_movies(user_factors, movie_factors, ratings), version_dir
        )


def _train_from_matrix(
    matrix: DenseMatrix, loss: AllCells, iterations: int
) -> tuple[DataFrame, ALSFit, DataFrame]:
    """Train ALS on the matrix and return its ratings, the final fit and the error curve."""
    ratings = checkpoint(matrix.ratings_with_shape())
    return ratings, *train_with_curve(ratings, loss, iterations)


def _write_recommendations(recommendations: DataFrame, version_dir: str) -> DataFrame:
    recommendations = checkpoint(reports.with_best_movie_line(recommendations))
    write_lines(recommendations.orderBy("user_id"), f"{version_dir}/recommendations")
    return recommendations
