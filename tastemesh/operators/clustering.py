"""k-means clustering of factor vectors."""

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemesh.functions import arrays
from tastemesh.functions.vectors import array_of, distance
from tastemesh.settings import RANK, SEED
from tastemesh.sources.workspace import checkpoint


def fit_centres(vectors: DataFrame, k: int, **options) -> np.ndarray:
    """Fit up to ``k`` centres to a non-empty table of vectors, passing ``options`` to ``KMeans``."""
    points = vectors.select(array_to_vector("features").alias("features"))
    # The default solver fails if there are fewer than k distinct vectors.
    return np.array(
        KMeans(k=k, seed=SEED, solver="row", **options).fit(points).clusterCenters()
    )


def nearest_centre(centres: np.ndarray) -> Column:
    """Return the index of the centre closest to each row's ``features``."""

    @F.arrow_udf("long")
    def nearest_centre_udf(features: pa.Array) -> pa.Array:
        x = arrays.to_matrix(features)
        half_sq_norms = (centres**2).sum(axis=1) / 2
        batches = arrays.batch_slices_by_cost(np.full(len(x), len(centres)))
        return pa.array(
            np.concatenate(
                [(x[batch] @ centres.T - half_sq_norms).argmax(1) for batch in batches]
            )
        )

    return nearest_centre_udf("features")


def cluster_users(
    users: DataFrame, k: int, rank: int = RANK, iterations: int = 50
) -> DataFrame:
    """Return (user_id, cluster_no, distance), measuring distance to the mean of the user's cluster."""
    if users.isEmpty():
        return users.selectExpr("user_id", "0 AS cluster_no", "0D AS distance")
    centres = fit_centres(users, k, maxIter=iterations, tol=0.0)
    assignments = checkpoint(
        users.withColumn("cluster_no", nearest_centre(centres).cast("int"))
    )
    mean = array_of(f"avg(features[{i}])" for i in range(rank)).alias("mean")
    cluster_means = assignments.groupBy("cluster_no").agg(mean)
    return assignments.join(F.broadcast(cluster_means), "cluster_no").select(
        "user_id", "cluster_no", distance("features", "mean", rank).alias("distance")
    )
