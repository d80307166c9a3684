"""Operations on the directed k-nearest-neighbour graph of users."""

import math
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemesh.functions.arrays import merge_components
from tastemesh.functions.columns import ranking_key
from tastemesh.operators.keyed import (
    broadcast_if_small,
    lookup_join,
    stack,
    top_per_key,
)
from tastemesh.operators.similarity import LOWER_ID_FIRST, symmetrize_pairs
from tastemesh.settings import N_NEIGHBOURS, Limits
from tastemesh.sources.workspace import checkpoint

_MIN_EDGES_PER_TASK = 2_000


def compute_degrees(
    users: DataFrame, similarities: DataFrame, k: int = N_NEIGHBOURS
) -> DataFrame:
    """Compute each user's eligible neighbour count, out-degree, in-degree and mutual edge count.

    A user's k-th neighbour serves as a cutoff, so each pair's edge directions can be determined
    from the two users' cutoffs alone.
    """
    pairs = checkpoint(similarities.select("user_a", "user_b", "similarity"))
    top_k = top_per_key(symmetrize_pairs(pairs), ["user_a"], "similarity", "user_b", k)
    cutoffs = checkpoint(
        top_k.filter(F.col("rank") == k).select("user_a", _neighbour_sort_key("user_b"))
    )
    cutoffs = broadcast_if_small(cutoffs)
    for src, dst in (("a", "b"), ("b", "a")):
        within_cutoff = F.isnull("cutoff") | (
            _neighbour_sort_key(f"user_{dst}") <= F.col("cutoff")
        )
        pairs = lookup_join(
            pairs, cutoffs.toDF(f"user_{src}", "cutoff"), f"user_{src}", "left"
        )
        pairs = pairs.withColumn(src, within_cutoff).drop("cutoff")
    endpoints = pairs.selectExpr(
        "stack(2, user_a, a, b, user_b, b, a) AS (user_id, chooses, chosen)"
    )
    return (
        stack([users, endpoints])
        .groupBy("user_id")
        .agg(
            F.count("chooses").alias("n_eligible"),
            F.count_if("chooses").alias("n_neighbours"),
            F.count_if("chosen").alias("n_chosen_by"),
            F.count_if(F.col("chooses") & F.col("chosen")).alias("n_mutual"),
        )
    )


def find_mutual_edges(neighbours: DataFrame) -> DataFrame:
    """Return (user_a, user_b), lower id first, for users who are each other's neighbours."""
    edges = neighbours.selectExpr("user_id AS user_a", "neighbour_id AS user_b")
    undirected_edges = edges.selectExpr(*LOWER_ID_FIRST)
    return (
        undirected_edges.groupBy("user_a", "user_b")
        .count()
        .filter("count = 2")
        .drop("count")
    )


def find_connected_components(users: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the connected component of each ``user_id`` as (user_id, group_id, group_size).

    A component is identified by its lowest user id. A user without edges is a component of size 1.
    """
    labelled = checkpoint(compute_component_labels(edges))
    components = labelled.groupBy("label").agg(
        F.min("user_id").alias("id"), F.count("*").alias("size")
    )
    return users.join(
        lookup_join(labelled, components, "label"), "user_id", "left"
    ).selectExpr(
        "user_id",
        "coalesce(id, user_id) AS group_id",
        "coalesce(size, 1L) AS group_size",
    )


def _neighbour_sort_key(neighbour_col: str) -> Column:
    """Build a sort key that matches neighbour ranking: descending similarity, then ascending id."""
    return F.struct(
        (-ranking_key(F.col("similarity"))).alias("key"),
        F.col(neighbour_col).alias("id"),
    )


def compute_component_labels(edges: DataFrame) -> DataFrame:
    """Return (user_id, label), where connected users share a label, using randomised contraction.

    In each iteration, every task merges the users connected within its partition, and the edges
    are relabelled with the merged ids. Redrawing random priorities each iteration shrinks the graph
    by a constant factor, even for a path graph (Bögeholz, Brand and Todor, 2020).
    """
    edges = checkpoint(edges)
    label_mappings = []
    for iteration in count():
        n_edges = edges.count()
        if not n_edges:
            break
        label_mappings.append(checkpoint(_contract_locally(edges, n_edges, iteration)))
        for endpoint in ("user_a", "user_b"):
            labelled_edges = lookup_join(
                edges, label_mappings[-1].toDF(endpoint, "label"), endpoint
            )
            edges = labelled_edges.withColumn(endpoint, F.col("label")).drop("label")
        edges = checkpoint(
            edges.filter("user_a != user_b").selectExpr(*LOWER_ID_FIRST).distinct()
        )

    labels = label_mappings.pop() if label_mappings else edges.toDF("user_id", "label")
    for mapping in reversed(label_mappings):
        resolved = lookup_join(mapping, labels.toDF("label", "final"), "label", "left")
        labels = resolved.selectExpr("user_id", "coalesce(final, label) AS label")
    return labels


def _contract_locally(edges: DataFrame, n_edges: int, iteration: int) -> DataFrame:
    """Label each user with the minimum-priority user reachable within any single partition."""
    spark = edges.sparkSession
    parallelism = min(
        spark.sparkContext.defaultParallelism, n_edges // _MIN_EDGES_PER_TASK
    )
    n_partitions = max(parallelism, math.ceil(2 * n_edges / Limits.of(spark).tile_rows))
    priorities = {
        f"priority_{suffix}": F.xxhash64(f"user_{suffix}", F.lit(iteration))
        for suffix in "ab"
    }
    return (
        symmetrize_pairs(edges)
        .withColumns(priorities)
        .repartition(n_partitions)
        .mapInArrow(_label_local_components, "user_id long, priority long, label long")
        .groupBy("user_id")
        .agg(F.min_by("label", "priority").alias("label"))
    )


def _label_local_components(batches):
    """Assign each user in a partition the id and priority of its component's minimum-priority user."""
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    endpoints, priorities = (
        np.concatenate([edges[f"{prefix}_{suffix}"] for suffix in "ab"])
        for prefix in ("user", "priority")
    )
    ids, first_index, inverse = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    priority_order = np.argsort(priorities[first_index])
    src, dst = np.argsort(priority_order)[inverse].reshape(2, -1)
    roots = merge_components(np.arange(len(ids)), src, dst)
    ids = ids[priority_order]
    priorities = priorities[first_index][priority_order]
    yield pa.record_batch(
        {"user_id": ids, "priority": priorities[roots], "label": ids[roots]}
    )
