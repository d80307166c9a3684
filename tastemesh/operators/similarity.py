"""Exact cosine similarity between users with enough co-rated movies, without a cross join.

All sums in the cosine, including the norms, cover only the movies that both users rated.

Each block of users is co-located in a tile with the packed histories of its candidate ``partners``.
Each pair's overlap is counted once using bitsets, and ratings are aligned only for pairs that meet
the minimum. Heavy (prolific) users, whose histories are too large for a tile, are compared with
joins in ``HeavyUserPairs`` instead.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.functions import overlaps
from tastemesh.operators.histories import build_means_and_histories
from tastemesh.operators.keyed import (
    broadcast_if_small,
    lookup_join,
    stack,
    top_per_key,
)
from tastemesh.operators.partners import HistoryBlocks
from tastemesh.operators.prolific import any_prolific
from tastemesh.operators.prolific_pairs import HeavyUserPairs
from tastemesh.operators.tiles import BlockSplitter, uniform_hash_sql, map_tiles
from tastemesh.operators.waves import build_wave_predicates
from tastemesh.parallel import run_concurrently
from tastemesh.settings import MIN_OVERLAP, N_NEIGHBOURS, Limits
from tastemesh.sources.workspace import checkpoint, checkpoint_with

LOWER_ID_FIRST = (
    "least(user_a, user_b) AS user_a",
    "greatest(user_a, user_b) AS user_b",
)

_PRODUCT_EXPRS = {
    "ab": "rating_a * rating_b",
    "aa": "rating_a * rating_a",
    "bb": "rating_b * rating_b",
}
_COSINE_SQL = "coalesce(try_divide(ab, sqrt(aa) * sqrt(bb)), 0D) AS similarity"
_SIMILARITIES_SCHEMA = "user_a long, user_b long, similarity double, n_shared long"
_CO_RATINGS_SCHEMA = (
    "user_a long, user_b long, movie_id long, rating_a double, rating_b double"
)
_NEIGHBOUR_LISTS_SCHEMA = (
    "block long, user_id long, "
    "neighbour_ids array<long>, similarities array<double>, overlaps array<long>"
)


class _TileRouting(NamedTuple):
    """Assignment of histories to tiles, with the estimated max and mean tiles per partner."""

    everyone: DataFrame
    partners: DataFrame
    split: BlockSplitter
    most_tiles: float
    mean_tiles: float


@dataclass(frozen=True)
class Comparison:
    """Pairwise comparison of users who have at least ``min_overlap`` movies in common.

    Attributes:
        histories: Stored or checkpointed output of ``pack_histories``.
        min_overlap: Minimum number of co-rated movies per pair. Must be at least the
            ``min_ratings`` used to build the histories.
        users: The ``user_id`` values to find partners for. Defaults to all users.
            Results include every pair that contains at least one of them.
        miss_rate: Maximum probability of missing any given pair. If above 0, candidates for short
            histories are generated from a sample of their movies. The pairs found are still exact.
    """

    histories: DataFrame
    min_overlap: int = MIN_OVERLAP
    users: DataFrame | None = None
    miss_rate: float = 0.0

    def __post_init__(self):
        if self.min_overlap < 1:
            raise ValueError("min_overlap must be at least 1")

    @classmethod
    def of(
        cls,
        ratings: DataFrame,
        min_overlap: int = MIN_OVERLAP,
        users: DataFrame | None = None,
    ) -> "Comparison":
        """Build a comparison from stored or checkpointed ratings, unique by user and movie."""
        _, histories = build_means_and_histories(ratings, min_overlap)
        return cls(histories, min_overlap, users)

    def narrowed(
        self, transforms: Sequence[Callable[[DataFrame], DataFrame]]
    ) -> list["Comparison"]:
        """Return one comparison per transform, each of which may drop movies or change ratings.

        Neither can increase a pair's overlap, so all comparisons reuse one candidate search and
        remain exact.
        """
        routing, has_heavy_users = self._plan
        all_histories = stack([routing.everyone, self.histories.filter("NOT whole")])

        def build_comparison(transform: Callable[[DataFrame], DataFrame]) -> Comparison:
            min_size_filter = f"size(movie_ids) >= if(whole, {self.min_overlap}, 1)"
            transformed = checkpoint(transform(all_histories)).filter(min_size_filter)
            plan = (
                routing._replace(everyone=transformed.filter("whole")),
                has_heavy_users,
            )
            histories = transformed.select(self.histories.columns)
            return _RoutedComparison(
                histories, self.min_overlap, self.users, self.miss_rate, plan
            )

        return run_concurrently(
            all_histories.sparkSession,
            *(partial(build_comparison, transform) for transform in transforms),
        )

    def similarities(self) -> DataFrame:
        """Return (user_a, user_b, similarity, n_shared) once per pair, with the lower id first."""
        pairs = self._map_tiles(
            overlaps.score_pairs, _SIMILARITIES_SCHEMA, "rating_values"
        )
        return stack(
            [pairs, self._prolific_pairs() if self._has_prolific_users else None]
        )

    def overlap_counts(self) -> DataFrame:
        """Return (n_shared, n_pairs) per overlap size, without reading or shuffling ratings."""
        counts = self._map_tiles(overlaps.count_overlaps, "n_shared long, n_pairs long")
        if self._has_prolific_users:
            counts = counts.union(self._prolific.sums().selectExpr("n_shared", "1L"))
        return counts.groupBy("n_shared").agg(F.sum("n_pairs").alias("n_pairs"))

    def co_ratings(self) -> DataFrame:
        """Return (user_a, user_b, movie_id, rating_a, rating_b) for each pair's co-rated movies.

        ``user_a`` is the lower id.
        """
        aligned = self._map_tiles(
            overlaps.align_ratings, _CO_RATINGS_SCHEMA, "rating_values"
        )
        aligned = stack(
            [aligned, self._prolific.co_ratings() if self._has_prolific_users else None]
        )
        return aligned.selectExpr(
            *LOWER_ID_FIRST,
            "movie_id",
            "if(user_a < user_b, rating_a, rating_b) AS rating_a",
            "if(user_a < user_b, rating_b, rating_a) AS rating_b",
        )

    def neighbour_lists(self, k: int = N_NEIGHBOURS) -> DataFrame:
        """Return each user's top ``k`` neighbours as a checkpointed DataFrame, one row per user.

        The columns are ``user_id``; the parallel arrays ``neighbour_ids``, ``similarities`` and
        ``overlaps``, sorted by descending similarity; and ``block``, which groups users with
        similar lists.

        Each tile emits a candidate list per user, and these are merged by user. Skewed users, who
        appear in many tiles, are pre-aggregated in parts first. When users have far more than ``k``
        partners, tiles run in ``waves`` and emit only candidates that beat the current top ``k``.
        """
        all_users, partners, splitter, max_tiles, mean_tiles = self._routes
        limits = Limits.of(partners.sparkSession)
        kernel = partial(overlaps.offer_neighbours, k=k)
        members = all_users.filter("home IS NOT NULL").select("block", "user_id")
        assignments = stack([partners, splitter.replicate(members)])
        skew_splitter = BlockSplitter(
            assignments, max(limits.tile_rows // k, 2), total=max_tiles, key="user_id"
        )
        bucket = F.expr(f"pmod(xxhash64(user_id, part), {math.ceil(max_tiles)})")

        def merge_wave(
            lists: DataFrame | None, wave: str, *extra_lists: DataFrame | None
        ) -> DataFrame:
            thresholds = None if lists is None else _get_top_k_thresholds(lists, k)
            candidates = self._map_tiles(
                kernel,
                _NEIGHBOUR_LISTS_SCHEMA,
                "rating_values",
                wave=wave,
                floors=thresholds,
            )
            if skew_splitter.needed:
                salted = skew_splitter.divide(
                    candidates, "neighbour_ids[0]"
                ).withColumn("bucket", bucket)
                candidates = _merge_neighbour_lists(salted, k, "bucket", "part")
            return checkpoint(
                _merge_neighbour_lists(
                    stack([candidates, lists, *extra_lists]), k, "block"
                )
            )

        *earlier_waves, last_wave = build_wave_predicates(
            uniform_hash_sql("block, part"), mean_tiles * min(limits.block_users / k, 1)
        )
        return merge_wave(
            reduce(merge_wave, earlier_waves, None), last_wave, self._prolific_offers(k)
        )

    @property
    def _routes(self) -> _TileRouting:
        return self._plan[0]

    @property
    def _has_prolific_users(self) -> bool:
        return self._plan[1]

    @cached_property
    def _plan(self) -> Sequence:
        steps = self._find_routes, partial(any_prolific, self.histories)
        return run_concurrently(self.histories.sparkSession, *steps)

    @cached_property
    def _prolific(self) -> HeavyUserPairs:
        return HeavyUserPairs(self.histories, self.min_overlap, self.users)

    def _find_routes(self) -> _TileRouting:
        eligible = self.histories.filter(
            f"whole AND size(movie_ids) >= {self.min_overlap}"
        )
        blocks = HistoryBlocks(eligible, self.users)
        limit = Limits.of(eligible.sparkSession).tile_partners
        partners, n_rows, n_blocks, n_users = checkpoint_with(
            blocks.partners(self.min_overlap, self.miss_rate),
            "count(*)",
            "approx_count_distinct(block, 0.2)",
            "approx_count_distinct(user_id, 0.2)",
        )
        splitter = BlockSplitter(partners, limit, total=n_rows)
        max_tiles = n_blocks + n_rows / limit
        return _TileRouting(
            blocks.everyone, partners, splitter, max_tiles, n_rows / max(n_users, 1)
        )

    def _map_tiles(
        self,
        kernel: Callable,
        schema: str,
        *extra_cols: str,
        wave: str = "true",
        floors: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``kernel`` to each tile in a wave, passing movie ids and ``extra_cols`` per user."""
        all_users, partners, splitter, *_ = self._routes
        users = all_users.select("block", "user_id", "home", "movie_ids", *extra_cols)
        if floors is not None:
            users = users.join(floors, "user_id", "left")
        members = splitter.replicate(users.filter("home IS NOT NULL")).filter(wave)
        partners = splitter.divide(partners, "user_id").filter(wave)
        return map_tiles(
            partial(kernel, min_overlap=self.min_overlap),
            schema,
            members=members.selectExpr("*", "part = 0 AS first_copy"),
            partners=partners.join(users.drop("block"), "user_id"),
        )

    def _prolific_pairs(self) -> DataFrame:
        return self._prolific.sums(**_PRODUCT_EXPRS).selectExpr(
            *LOWER_ID_FIRST, _COSINE_SQL, "n_shared"
        )

    def _prolific_offers(self, k: int) -> DataFrame | None:
        """Return each user's top ``k`` pairs involving a heavy user, as single-neighbour lists."""
        if not self._has_prolific_users:
            return None
        edges = symmetrize_pairs(self._prolific_pairs())
        if self.users is not None:
            edges = lookup_join(edges, self.users.toDF("user_a"), "user_a", "left_semi")
        top_edges = top_per_key(edges, ["user_a"], "similarity", "user_b", k)
        home_blocks = self._routes.everyone.selectExpr("user_id AS user_a", "home")
        return top_edges.join(home_blocks, "user_a", "left").selectExpr(
            "coalesce(home, xxhash64(user_a)) AS block",
            "user_a AS user_id",
            "array(user_b) AS neighbour_ids",
            "array(similarity) AS similarities",
            "array(n_shared) AS overlaps",
        )


@dataclass(frozen=True)
class _RoutedComparison(Comparison):
    """A comparison with precomputed tile routing."""

    plan: Sequence = ()

    @property
    def _plan(self) -> Sequence:
        return self.plan


def count_overlaps(pairs: DataFrame, min_overlap: int = MIN_OVERLAP) -> DataFrame:
    """``Comparison.overlap_counts`` from nothing but stored, distinct (user_id, movie_id)."""
    null_ratings = pairs.withColumn("rating", F.lit(None).cast("double"))
    return Comparison.of(null_ratings, min_overlap).overlap_counts()


def compute_cosine_similarity(co_ratings: DataFrame) -> DataFrame:
    """Aggregate co-ratings to (user_a, user_b, similarity, n_shared). A zero norm gives 0."""
    sum_exprs = (
        F.expr(f"sum({sql}) AS {name}") for name, sql in _PRODUCT_EXPRS.items()
    )
    sums = co_ratings.groupBy("user_a", "user_b").agg(
        F.expr("count(rating_a) n_shared"), *sum_exprs
    )
    return sums.selectExpr("user_a", "user_b", _COSINE_SQL, "n_shared")


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each pair in both directions, in a single pass over the input."""
    other_cols = [name for name in pairs.columns if name not in ("user_a", "user_b")]
    both_directions = "inline(array(struct(user_a, user_b), struct(user_b AS user_a, user_a AS user_b)))"
    return pairs.selectExpr(both_directions, *other_cols)


def similarity_to_user(ratings: DataFrame, user_id: int) -> DataFrame:
    """Return (other_id, similarity, n_shared) for one user against all others, at any overlap."""
    user_ratings = ratings.filter(F.col("user_id") == user_id).selectExpr(
        "movie_id", "rating AS rating_a"
    )
    n_ratings = user_ratings.count()
    other_ratings = (
        ratings.filter(F.col("user_id") != user_id) if n_ratings else ratings.limit(0)
    )
    aligned = lookup_join(
        other_ratings, broadcast_if_small(user_ratings, n_ratings), "movie_id", "left"
    ).select(
        F.lit(user_id).alias("user_a"),
        F.col("user_id").alias("user_b"),
        "rating_a",
        F.when(F.col("rating_a").isNotNull(), F.col("rating")).alias("rating_b"),
    )
    return compute_cosine_similarity(aligned).selectExpr(
        "user_b AS other_id", "similarity", "n_shared"
    )


def explode_neighbour_lists(lists: DataFrame, *keep: str) -> DataFrame:
    """Explode neighbour lists into rows of (user_id, rank, neighbour_id, similarity, n_shared)."""
    return lists.selectExpr(
        "*", "posexplode(neighbour_ids) AS (place, neighbour_id)"
    ).selectExpr(
        *keep,
        "user_id",
        "place + 1 AS rank",
        "neighbour_id",
        "similarities[place] AS similarity",
        "overlaps[place] AS n_shared",
    )


def _get_top_k_thresholds(lists: DataFrame, k: int) -> DataFrame:
    """Return (user_id, floor, floor_id): the k-th similarity and neighbour of each full list."""
    threshold_exprs = (
        f"similarities[{k - 1}] AS floor",
        f"neighbour_ids[{k - 1}] AS floor_id",
    )
    return lists.filter(F.size("neighbour_ids") == k).selectExpr(
        "user_id", *threshold_exprs
    )


def _merge_neighbour_lists(
    candidates: DataFrame, k: int, group: str, *extra_keys: str
) -> DataFrame:
    """Merge candidate lists into one top-``k`` list per block, user, ``group`` and ``extra_keys``.

    The data is partitioned by ``group``, and Python receives one group at a time regardless of
    partition size. Lists in the same block repeat the same ids, so they are cheap to shuffle and
    reduce while co-located.
    """
    id_cols = ("block", "user_id")
    list_cols = ("neighbour_ids", "similarities", "overlaps")

    def truncate_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return overlaps.truncate_neighbour_lists(
            (batch.select([*id_cols, *list_cols]) for batch in batches), k
        )

    keys = dict.fromkeys([*id_cols, group])
    grouped = candidates.repartition(group).groupBy(*keys, *extra_keys)
    concatenated = grouped.agg(
        F.collect_list(F.struct(*list_cols)).alias("offers")
    ).selectExpr(*keys, *(f"flatten(offers.{name}) AS {name}" for name in list_cols))
    return concatenated.groupBy(group).applyInArrow(
        truncate_lists, _NEIGHBOUR_LISTS_SCHEMA
    )
