"""Least-squares weights for blending several predictions."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.functions.vectors import array_of
from tastemesh.sources.workspace import checkpoint

# Singular values below this fraction of the largest are rounding noise from collinear inputs.
_RANK_TOLERANCE = 1e-12


def fit_blend_weights(
    df: DataFrame, input_cols: Sequence[str], target_col: str = "rating"
) -> DataFrame:
    """Fit the target as a weighted sum of the input columns and return (term, weight, rmse).

    Spark aggregates the rows into the normal equations. If the least-squares solution is not
    unique, the minimum-norm one is used. Empty input gives an empty result.
    """
    df = checkpoint(df.select(*input_cols, target_col))
    moments = array_of(
        f"coalesce(sum({a} * {b}), 0D)" for a in input_cols for b in df.columns
    )
    equations = np.reshape(df.agg(moments).first()[0], (len(input_cols), -1))
    solution, *_ = np.linalg.lstsq(
        equations[:, :-1], equations[:, -1], rcond=_RANK_TOLERANCE
    )
    weights = solution.tolist()
    error = sum(
        F.col(name) * weight for name, weight in zip(input_cols, weights)
    ) - F.col(target_col)
    terms = F.explode(F.map_from_arrays(F.lit(list(input_cols)), F.lit(weights)))
    return (
        df.agg(F.sqrt(F.avg(error * error)).alias("rmse"))
        .filter("rmse IS NOT NULL")
        .select(terms.alias("term", "weight"), "rmse")
    )
