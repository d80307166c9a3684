"""Publish and incrementally refresh the neighbour model or the similarity table.

Both are stored as plain Parquet tables, along with their parameters and the ratings, means and
histories they were derived from. A refresh reads no other data. It recomputes only the rows
affected by the changes, and writes a new version into which all other rows are copied.

The latest change for each user-movie pair is stored too. Changes may therefore arrive out of order,
and stale or already applied changes are ignored, so a refresh is idempotent and safe to retry.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemesh.functions.columns import ranking_key
from tastemesh.operators.histories import count_movie_raters, pack_histories
from tastemesh.operators.keyed import (
    broadcast_if_small,
    checkpoint_lookup_table,
    compute_table_fingerprint,
    lookup_join,
    stack,
)
from tastemesh.operators.neighbours import NeighbourModel
from tastemesh.operators.ratings import (
    PAIR_KEY,
    RATING_COLUMNS,
    apply_changes,
    get_latest_changes,
    compute_rating_means,
)
from tastemesh.operators.similarity import (
    Comparison,
    symmetrize_pairs,
    explode_neighbour_lists,
)
from tastemesh.parallel import run_concurrently
from tastemesh.settings import MIN_OVERLAP, N_NEIGHBOURS
from tastemesh.sources.tables import SCHEMAS, create_small_df
from tastemesh.sources.versions import VersionedDirectory
from tastemesh.sources.workspace import checkpoint, checkpoint_with

_PAIR_KEY_COLUMNS = ["user_a", "user_b"]


def publish_model(
    ratings: DataFrame,
    output: str,
    k: int = N_NEIGHBOURS,
    min_overlap: int = MIN_OVERLAP,
) -> NeighbourModel:
    """Fit and publish a neighbour model, and return it as read back from storage.

    Readers see the new model only once all of its tables are written. The in-progress version is
    named after a fingerprint of the input, so a restart reuses completed tables but never mixes
    them with tables built from different ratings or parameters.

    Raises:
        ValueError: if ``ratings`` contains duplicate user-movie pairs.
    """

    def build_lists(comparison: Comparison) -> DataFrame:
        return _mark_lists_unchanged(comparison.neighbour_lists(k))

    _publish_version(ratings, output, "neighbours", build_lists, min_overlap, k)
    return load_model(ratings.sparkSession, output)


def load_model(
    spark: SparkSession, output: str, k: int | None = None
) -> NeighbourModel:
    """Load the latest complete model, optionally limited to the ``k`` nearest neighbours."""
    version = _PublishedVersion(spark, output)
    means, histories, lists = map(version.read, ("means", "histories", "neighbours"))
    model = NeighbourModel(
        means, histories, lists.drop("previous_ids"), version.notes["k"]
    )
    return model.nearest(k) if k else model


def refresh_model(changes: DataFrame, output: str) -> DataFrame:
    """Incrementally refresh a published model, recomputing only the affected neighbour lists.

    A list is affected if it belongs to a changed user, contains one, or could now include one.
    Returns the stored model's ``neighbours``, each with its ``neighbour_mean`` and its
    ``previous_rank`` in that list, if any.
    """
    version = _refresh_version(changes, output, "neighbours", _recompute_lists)
    neighbours = explode_neighbour_lists(version.read("neighbours"), "previous_ids")
    previous_rank_expr = "int(nullif(array_position(previous_ids, neighbour_id), 0))"
    # Drop previous_ids before the join, which would otherwise shuffle the array once per neighbour.
    neighbours = neighbours.selectExpr(
        *neighbours.columns[1:],
        f"if(previous_ids IS NULL, rank, {previous_rank_expr}) AS previous_rank",
    )
    active_users = version.read("means").filter(
        F.col("n_ratings") >= version.notes["min_overlap"]
    )
    means = active_users.selectExpr(
        "user_id AS neighbour_id", "mean_rating AS neighbour_mean"
    )
    return lookup_join(neighbours, broadcast_if_small(means), "neighbour_id").select(
        *neighbours.columns[:-1], "neighbour_mean", "previous_rank"
    )


def publish_similarities(
    ratings: DataFrame, output: str, min_overlap: int = MIN_OVERLAP
) -> DataFrame:
    """Publish the similarity of every eligible user pair, versioned as in ``publish_model``."""
    _publish_version(
        ratings,
        output,
        "pairs",
        lambda c: _mark_pairs_unchanged(c.similarities()),
        min_overlap,
    )
    return (
        _PublishedVersion(ratings.sparkSession, output)
        .read("pairs")
        .drop("previous_similarity")
    )


def refresh_similarities(changes: DataFrame, output: str) -> DataFrame:
    """Incrementally refresh the published similarities and return them.

    Only pairs involving a changed user are recomputed. The result also includes each pair's
    ``previous_similarity``, which is null for a newly eligible pair.
    """
    return _refresh_version(changes, output, "pairs", _recompute_pairs).read("pairs")


class _PublishedVersion:
    """Reader for the tables and metadata (``notes``) of an output's latest complete version."""

    def __init__(self, spark: SparkSession, output: str):
        versions = VersionedDirectory(spark, output)
        self._spark = spark
        self._folder = versions.latest()
        self.notes = versions.notes(self._folder)

    def read(self, name: str) -> DataFrame:
        return VersionedDirectory(self._spark, f"{self._folder}/{name}").read_table()


def _publish_version(
    ratings: DataFrame,
    output: str,
    name: str,
    build_fn: Callable[[Comparison], DataFrame],
    min_overlap: int,
    k: int | None = None,
) -> None:
    spark, ratings = ratings.sparkSession, ratings.select(RATING_COLUMNS)
    if n_duplicates := ratings.groupBy(PAIR_KEY).count().filter("count > 1").count():
        raise ValueError(
            f"{n_duplicates} user and movie pairs are rated more than once"
        )
    attempt_id = f"{compute_table_fingerprint(ratings)}-{k}-{min_overlap}"
    metadata = dict(k=k, min_overlap=min_overlap)
    with VersionedDirectory(spark, output).writing(
        attempt=attempt_id, notes=metadata
    ) as version_path:

        def read_or_write_table(
            table_name: str, rows: Callable[[], DataFrame]
        ) -> DataFrame:
            table_dir = VersionedDirectory(spark, f"{version_path}/{table_name}")
            return (
                table_dir.read_table()
                if table_dir.versions()
                else table_dir.write_table(rows())
            )

        read_or_write_table(
            "changes", lambda: create_small_df(spark, [], SCHEMAS["rating_changes"])
        )
        ratings = read_or_write_table("ratings", lambda: ratings)
        means = read_or_write_table("means", lambda: compute_rating_means(ratings))
        rater_counts = read_or_write_table(
            "audiences", lambda: count_movie_raters(ratings, means, min_overlap)
        )
        histories = read_or_write_table(
            "histories",
            lambda: pack_histories(ratings, means, min_overlap, rater_counts),
        )
        read_or_write_table(name, lambda: build_fn(Comparison(histories, min_overlap)))


def _refresh_version(
    changes: DataFrame,
    output: str,
    name: str,
    recompute_fn: Callable[[_PublishedVersion, Comparison], DataFrame],
) -> _PublishedVersion:
    """Write the next version, using ``recompute_fn`` to update table ``name`` for changed users."""
    spark = changes.sparkSession
    base_version = _PublishedVersion(changes.sparkSession, output)
    applied_changes = base_version.read("changes")
    min_overlap = base_version.notes["min_overlap"]
    latest_changes = checkpoint(
        get_latest_changes(
            applied_changes.unionByName(changes.select(applied_changes.columns))
        )
    )
    new_changes, n_new_changes = checkpoint_with(
        latest_changes.subtract(applied_changes), "count(*)"
    )
    if not n_new_changes:
        return base_version

    users = checkpoint_lookup_table(new_changes.select("user_id").distinct())
    rater_counts = base_version.read("audiences")
    ratings = checkpoint(
        apply_changes(
            lookup_join(base_version.read("ratings"), users, "user_id"), new_changes
        )
    )
    means = checkpoint(compute_rating_means(ratings))
    histories = checkpoint(pack_histories(ratings, means, min_overlap, rater_counts))
    tables = {"changes": latest_changes, "audiences": rater_counts}
    for table, df in {
        "ratings": ratings,
        "means": means,
        "histories": histories,
    }.items():
        tables[table] = df.unionByName(
            _exclude_users(base_version.read(table), users, "user_id")
        )
    # A comparison scans the histories many times, so checkpoint to avoid repeating the anti join.
    tables["histories"] = checkpoint(tables["histories"])
    tables[name] = recompute_fn(
        base_version, Comparison(tables["histories"], min_overlap, users)
    )

    with VersionedDirectory(spark, output).writing(
        notes=base_version.notes
    ) as version_path:
        writes = (
            (VersionedDirectory(spark, f"{version_path}/{table}"), tables[table])
            for table in tables
        )
        run_concurrently(
            spark, *(partial(table_dir.write_table, df) for table_dir, df in writes)
        )
    return _PublishedVersion(spark, output)


def _recompute_lists(base_version: _PublishedVersion, changed: Comparison) -> DataFrame:
    lists = base_version.read("neighbours")
    k = base_version.notes["k"]
    changed_neighbours = lookup_join(
        explode_neighbour_lists(lists),
        changed.users.toDF("neighbour_id"),
        "neighbour_id",
    )
    kth_similarity = ranking_key(F.get("similarities", k - 1)).alias("weakest")
    candidates = symmetrize_pairs(changed.similarities()).withColumnRenamed(
        "user_a", "user_id"
    )
    candidates = candidates.groupBy("user_id").agg(
        ranking_key(F.max("similarity")).alias("offer")
    )
    candidates = candidates.join(
        lists.select("user_id", kth_similarity), "user_id", "left"
    )
    affected_dfs = (
        changed.users,
        changed_neighbours,
        candidates.filter("weakest IS NULL OR offer >= weakest"),
    )
    affected_users = checkpoint_lookup_table(
        stack([df.select("user_id") for df in affected_dfs]).distinct()
    )

    previous = lists.selectExpr("user_id", "neighbour_ids AS previous_ids")
    previous = lookup_join(previous, affected_users, "user_id")
    recomputed = (
        replace(changed, users=affected_users)
        .neighbour_lists(k)
        .join(previous, "user_id", "left")
    )
    recomputed = recomputed.withColumn(
        "previous_ids", F.expr("coalesce(previous_ids, array())")
    )
    return _mark_lists_unchanged(
        _exclude_users(lists, affected_users, "user_id")
    ).unionByName(recomputed)


def _recompute_pairs(base_version: _PublishedVersion, changed: Comparison) -> DataFrame:
    pairs = _mark_pairs_unchanged(base_version.read("pairs"))
    users = changed.users
    remaining_pairs = _exclude_users(pairs, users, "user_a")
    affected_dfs = (
        lookup_join(df, users.toDF(key), key)
        for df, key in zip((pairs, remaining_pairs), _PAIR_KEY_COLUMNS)
    )
    previous = stack(list(affected_dfs)).select(
        *_PAIR_KEY_COLUMNS, "previous_similarity"
    )
    recomputed = changed.similarities().join(previous, _PAIR_KEY_COLUMNS, "left")
    return recomputed.unionByName(_exclude_users(remaining_pairs, users, "user_b"))


def _exclude_users(rows: DataFrame, users: DataFrame, key: str) -> DataFrame:
    return lookup_join(rows, users.toDF(key), key, "left_anti")


def _mark_lists_unchanged(lists: DataFrame) -> DataFrame:
    """Set ``previous_ids`` to null; only lists recomputed by the latest refresh have a value."""
    return lists.withColumn("previous_ids", F.lit(None).cast("array<long>"))


def _mark_pairs_unchanged(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("previous_similarity", F.col("similarity"))
