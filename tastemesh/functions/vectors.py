"""Column expressions on factor vectors, unrolled by index to stay within whole-stage codegen."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tastemesh.functions.columns import is_finite


def all_finite(values: Column | str) -> Column:
    """Return true for a non-empty array with no null, NaN or infinite value; else false or null."""
    # array_contains returns null, not false, if there is no match and the array contains a null.
    no_nan_or_null = ~F.array_contains(values, float("nan"))
    return (
        no_nan_or_null & is_finite(F.array_min(values)) & is_finite(F.array_max(values))
    )


def is_vector(features: str, rank: int) -> Column:
    """Return true for an array of exactly ``rank`` finite numbers."""
    return (F.size(features) == rank) & all_finite(features)


def dot(left: str, right: str, rank: int) -> Column:
    """Return the dot product of two array columns."""
    return F.expr(" + ".join(f"{left}[{i}] * {right}[{i}]" for i in range(rank)))


def distance(left: str, right: str, rank: int) -> Column:
    """Return the Euclidean distance between two array columns."""
    return F.sqrt(
        F.expr(" + ".join(f"pow({left}[{i}] - {right}[{i}], 2)" for i in range(rank)))
    )


def zeros(rank: int) -> Column:
    """Return a zero vector of length ``rank``."""
    return F.array_repeat(F.lit(0.0), rank)


def array_of(expressions) -> Column:
    """Build an array column from SQL expressions in a single call to Spark."""
    return F.expr(f"array({', '.join(expressions)})")
