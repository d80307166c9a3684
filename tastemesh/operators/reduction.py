"""Tree reduction that sums one small array from each of a large number of tasks."""

import math
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTIAL_SUMS_SCHEMA = "place long, share array<double>"

# Maximum number of partial sums that one task, or the driver, combines.
FAN_IN = 64


def tree_sum(partials: DataFrame, n_partitions: int) -> np.ndarray | float:
    """Sum the equal-length arrays of a ``PARTIAL_SUMS_SCHEMA`` table element-wise.

    Every ``place`` must be below ``n_partitions``. Adjacent partial sums are added level by level
    and always in ``place`` order, so the result is bitwise reproducible. Empty input sums to 0.
    """
    sorted_partials = F.sort_array(F.collect_list(F.struct("place", "share")))[
        "share"
    ].alias("all")
    sum_sql = "aggregate(slice(all, 2, size(all)), all[0], (a, b) -> zip_with(a, b, (x, y) -> x + y))"
    while n_partitions > FAN_IN:
        branches = partials.groupBy(F.expr(f"place div {FAN_IN} AS branch")).agg(
            sorted_partials
        )
        partials = branches.selectExpr("branch AS place", f"{sum_sql} AS share")
        n_partitions = math.ceil(n_partitions / FAN_IN)
    return sum_partials_locally(partials.select("place", "share").collect())


def sum_partials_locally(partials: Iterable[tuple]) -> np.ndarray | float:
    """Sum collected (place, share) rows in ``place`` order, as the last level of ``tree_sum``."""
    return sum((np.array(partial_sum) for _, partial_sum in sorted(partials)), 0.0)
