"""User-based k-nearest-neighbour model for rating predictions and recommendations.

Joining every user with every rating of every neighbour would multiply the ratings by up to the
neighbourhood size. Users in a block share most of their neighbours, so each neighbour's history is
shuffled to a block once, and the weighted sums are computed in the block's tiles. A block with too
many ratings or requests for one task is partitioned by movie, so no sum spans multiple tiles.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.functions.votes import (
    list_votes,
    score_by_vectors,
    score_movies,
    sum_votes,
)
from tastemesh.operators.histories import (
    RatingTransform,
    build_means_and_histories,
    pack_variants,
    variant_histories,
)
from tastemesh.operators.keyed import (
    broadcast_if_small,
    lookup_join,
    stack,
    top_per_key,
)
from tastemesh.operators.prolific import excerpts_for_requests, excerpts_for_top
from tastemesh.operators.ratings import PAIR_KEY
from tastemesh.operators.similarity import Comparison, explode_neighbour_lists
from tastemesh.operators.tiles import (
    TILE_KEY,
    BlockSplitter,
    uniform_hash_sql,
    map_tiles,
    hash_to_part_sql,
)
from tastemesh.parallel import run_concurrently
from tastemesh.settings import TOP_N, MIN_OVERLAP, N_NEIGHBOURS, Limits
from tastemesh.sources.workspace import checkpoint, checkpoint_with

_HISTORY_COLUMNS = ("block", "user_id", "mean_rating", "movie_ids", "rating_values")
_SCORES_SCHEMA = "user_id long, movie_id long, score double, weight double, support int"
_CANDIDATES_SCHEMA = "user_id long, movie_id long, score double, support int"
_VOTES_SCHEMA = (
    "user_id long, movie_id long, neighbour_id long, similarity double, rating double"
)
_DEVIATIONS_SCHEMA = "user_id long, movie_id long, shifts array<double>, weights array<double>, raters array<int>"


@dataclass(frozen=True)
class NeighbourModel:
    """A fitted user-based collaborative filtering model.

    Attributes:
        means: (user_id, n_ratings, mean_rating) for every user.
        histories: the packed ratings of users who can have neighbours; see ``pack_histories``.
        lists: each user's neighbours; see ``Comparison.neighbour_lists``.
        k: the maximum number of neighbours per user.
    """

    means: DataFrame
    histories: DataFrame
    lists: DataFrame
    k: int = N_NEIGHBOURS

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        k: int = N_NEIGHBOURS,
        min_overlap: int = MIN_OVERLAP,
        users: DataFrame | None = None,
    ) -> "NeighbourModel":
        """Find each user's ``k`` most similar users among those sharing ``min_overlap`` movies.

        Args:
            ratings: one row per user and movie. It is read several times, so it should be
                stored or checkpointed.
            users: find neighbours only for these ``user_id`` values. Any user can be a neighbour.
        """
        means, histories = build_means_and_histories(ratings, min_overlap)
        neighbour_lists = Comparison(histories, min_overlap, users).neighbour_lists(k)
        return cls(means, histories, neighbour_lists, k)

    @classmethod
    def fit_variants(
        cls,
        ratings: DataFrame,
        variants: Sequence[RatingTransform],
        k: int = N_NEIGHBOURS,
        min_overlap: int = MIN_OVERLAP,
    ) -> list["NeighbourModel"]:
        """Fit one model per variant of the ratings, as ``fit`` would; see ``pack_variants``.

        Packing and candidate generation run once for all variants. Each model's means, overlaps,
        similarities and neighbours depend only on its own variant.
        """
        means, combined_histories = pack_variants(ratings, variants, min_overlap)
        selectors = [
            partial(variant_histories, *indexed_variant)
            for indexed_variant in enumerate(variants)
        ]
        comparisons = Comparison(combined_histories, min_overlap).narrowed(selectors)

        def fit_variant(
            variant_means: DataFrame, comparison: Comparison
        ) -> NeighbourModel:
            return cls(
                variant_means, comparison.histories, comparison.neighbour_lists(k), k
            )

        fit_jobs = (
            partial(fit_variant, *args) for args in zip(means, comparisons, strict=True)
        )
        return run_concurrently(ratings.sparkSession, *fit_jobs)

    def nearest(self, k: int) -> "NeighbourModel":
        """Return the model truncated to each user's ``k`` nearest neighbours."""
        if k >= self.k:
            return self
        array_cols = ("neighbour_ids", "similarities", "overlaps")
        truncated = self.lists.withColumns(
            {name: F.slice(name, 1, k) for name in array_cols}
        )
        return replace(self, lists=truncated, k=k)

    def for_users(self, users: DataFrame) -> "NeighbourModel":
        """Return the model with only these users' neighbour lists, so scoring shuffles less data."""
        target_users = broadcast_if_small(users.select("user_id").distinct())
        return replace(
            self,
            lists=checkpoint(self.lists.join(target_users, "user_id", "left_semi")),
        )

    def neighbours(self) -> DataFrame:
        """Return (user_id, rank, neighbour_id, similarity, n_shared), ranked most similar first."""
        return explode_neighbour_lists(self.lists)

    def seen(self) -> DataFrame:
        """Return the rated (user_id, movie_ids) of users who can have neighbours, a row per slice."""
        return self.histories.select("user_id", "movie_ids")

    def candidate_scores(self, excluded: DataFrame | None = None) -> DataFrame:
        """Score each movie rated by a user's neighbours with their similarity-weighted mean rating.

        ``weight`` is the sum of those neighbours' similarities and ``support`` is their count. A
        movie with zero weight is not scored. ``excluded`` has the same schema as ``seen``.
        """
        return self._map_tiles(score_movies, _SCORES_SCHEMA, excluded)

    def recommend(self, n: int = TOP_N, unseen: bool = False) -> DataFrame:
        """Return each user's top ``n`` rows of ``candidate_scores``, with their ``rank``.

        Movies that the user has already rated are included unless ``unseen`` is set.
        """
        kernel = partial(score_movies, n=n)
        prune_histories = partial(excerpts_for_top, n=n)
        top_per_tile = self._map_tiles(
            kernel, _SCORES_SCHEMA, self.seen() if unseen else None, prune_histories
        )
        top_n = top_per_key(top_per_tile, ["user_id"], "score", "movie_id", n)
        return top_n.select("user_id", "rank", "movie_id", "score", "weight", "support")

    def rank_by_vectors(
        self, users: DataFrame, movies: DataFrame, excluded: DataFrame, n: int = TOP_N
    ) -> DataFrame:
        """Rank the neighbours' movies by dot product, as (user_id, movie_id, score, support, rank).

        Each tile scores its own candidates and emits only the top ``n`` per user.
        """
        model_with_vectors = replace(self, lists=self.lists.join(users, "user_id"))
        kernel = partial(score_by_vectors, n=n)
        top_per_tile = model_with_vectors._map_tiles(
            kernel, _CANDIDATES_SCHEMA, excluded, vectors=movies
        )
        return top_per_key(top_per_tile, ["user_id"], "score", "movie_id", n)

    def votes(self, pairs: DataFrame, n: int | None = None) -> DataFrame:
        """Return the id, similarity and rating of each neighbour who rated each distinct pair.

        If ``n`` is set, the tiles emit only the ``n`` largest contributors to each pair's score.
        """
        return self._map_pairs(partial(list_votes, n=n), _VOTES_SCHEMA, pairs)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Predict each row's rating from all of the user's neighbours; see ``predict_by_size``."""
        return self.predict_by_size(pairs, [self.k]).drop("k")

    def predict_by_size(self, pairs: DataFrame, sizes: Sequence[int]) -> DataFrame:
        """Predict each row's rating once for each neighbourhood size ``k``, in a single pass.

        The ``prediction`` is the user's mean plus the weighted mean deviation of the neighbours'
        ratings from their own means. The top ``k`` neighbours are selected before filtering to
        those who rated the movie: ``n_raters`` is their count, and ``weight`` is the sum of their
        absolute similarities. The prediction falls back to the user's mean if the weight is zero,
        and to 0 for an unknown user. It is not clipped to the rating scale.
        """
        if max(sizes) > self.k:
            raise ValueError(f"the model holds only {self.k} neighbours for each user")
        sizes = sorted(set(sizes))
        deviations = self._map_pairs(
            partial(sum_votes, sizes=sizes), _DEVIATIONS_SCHEMA, pairs
        )
        user_means = self.means.selectExpr("user_id", "mean_rating AS level")
        return (
            lookup_join(pairs, user_means, "user_id", "left")
            .join(deviations, PAIR_KEY, "left")
            .select("*", F.posexplode(F.lit(sizes)).alias("place", "k"))
            .selectExpr(
                *pairs.columns,
                "k",
                "coalesce(level, 0D) + coalesce(shifts[place], 0D) AS prediction",
                "coalesce(weights[place], 0D) AS weight",
                "coalesce(raters[place], 0) AS n_raters",
            )
        )

    @cached_property
    def _needed_slices(self) -> tuple[DataFrame, int, int]:
        """The history rows that each block needs, their total load, and how many are partial.

        The rows are (block, user_id, slice, whole, load), where ``load`` is the number of ratings.
        """
        block_neighbours = self.lists.selectExpr(
            "block", "explode(neighbour_ids) AS user_id"
        ).distinct()
        slices = self.histories.selectExpr(
            "user_id", "slice", "whole", "size(movie_ids) AS load"
        )
        agg_exprs = "coalesce(sum(load), 0)", "count_if(NOT whole)"
        return checkpoint_with(block_neighbours.join(slices, "user_id"), *agg_exprs)

    def _map_pairs(self, kernel: Callable, schema: str, pairs: DataFrame) -> DataFrame:
        requests = (
            pairs.select(PAIR_KEY)
            .distinct()
            .selectExpr("user_id", "array(movie_id) AS movie_ids")
        )
        return self._map_tiles(kernel, schema, requests, excerpts_for_requests)

    def _map_tiles(
        self,
        kernel: Callable,
        schema: str,
        marked: DataFrame | None,
        prune_histories: Callable | None = None,
        vectors: DataFrame | None = None,
    ) -> DataFrame:
        """Cogroup neighbour lists, neighbour histories and marked movies by tile and run ``kernel``.

        ``marked`` holds each user's requested or excluded movies. ``prune_histories`` selects the
        ratings of heavy neighbours that the kernel needs; by default, all are sent. Movie
        ``vectors`` are joined in for the movies in each tile.
        """
        (needed_slices, total_load, n_slices), inputs = self._needed_slices, {}
        if marked is not None:
            marked_with_block = lookup_join(
                marked, self.lists.select("user_id", "block"), "user_id"
            )
            inputs["marked"], n_marked = checkpoint_with(
                marked_with_block, "coalesce(sum(size(movie_ids)), 0)"
            )
            total_load += n_marked
        if prune_histories and n_slices:
            needed_slices, inputs["histories"] = prune_histories(
                needed_slices, self.histories, inputs.get("marked")
            )

        loads = [
            df.selectExpr("block", "size(movie_ids) AS load") for df in inputs.values()
        ]
        max_tile_rows = Limits.of(needed_slices.sparkSession).tile_rows
        splitter = BlockSplitter(
            stack([needed_slices, *loads]), max_tile_rows, "load", total_load
        )
        unpruned = needed_slices.join(self.histories, ["user_id", "slice"]).select(
            *_HISTORY_COLUMNS
        )
        inputs["histories"] = stack([unpruned, inputs.get("histories")])
        inputs = {
            name: _partition_by_movie(splitter.with_parts(df))
            for name, df in inputs.items()
        }
        if vectors is not None:
            tile_movies = inputs["histories"].selectExpr(
                *TILE_KEY, "explode(movie_ids) AS movie_id"
            )
            inputs["vectors"] = lookup_join(tile_movies.distinct(), vectors, "movie_id")
        neighbour_lists = splitter.replicate(self.lists.drop("overlaps"))
        return map_tiles(kernel, schema, lists=neighbour_lists, **inputs)


def _partition_by_movie(packed: DataFrame) -> DataFrame:
    """Assign packed rows a ``part``, exploding the rows of split blocks to one row per movie."""
    array_cols = [
        name for name in ("movie_ids", "rating_values") if name in packed.columns
    ]
    length_sql = "if(parts = 1, size(movie_ids), 1)"
    return (
        packed.selectExpr(
            "*", f"explode(sequence(1, size(movie_ids), {length_sql})) AS start"
        )
        .withColumns(
            {name: F.expr(f"slice({name}, start, {length_sql})") for name in array_cols}
        )
        .withColumn("part", F.expr(hash_to_part_sql(uniform_hash_sql("movie_ids[0]"))))
        .drop("start", "parts")
    )
