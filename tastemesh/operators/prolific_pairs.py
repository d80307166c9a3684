"""Overlap join for pairs involving a heavy user, whose sliced history cannot be compared in a tile.

Each user is joined to the heavy raters of each of their movies, except for a few very popular
movies that would match nearly everyone. A pair's matches are aggregated in one pass. Its popular
movies are looked up only if they could still bring it to the minimum overlap, so incidental matches
are discarded right after that aggregation.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemesh.operators.histories import unpack_histories, with_target_flag
from tastemesh.operators.keyed import checkpoint_lookup_table, lookup_join, stack
from tastemesh.settings import Limits
from tastemesh.sources.workspace import checkpoint

_USER_PAIR_KEY = ["user_a", "user_b"]


class HeavyUserPairs:
    """Distinct user pairs that share ``min_overlap`` movies, where ``user_b`` is a heavy user.

    Args:
        histories: a stored or checkpointed result of ``pack_histories``.
        users: the target ``user_id`` values. If given, pairs of two non-target users are skipped.

    Attributes:
        meetings: one row per pair and shared movie, excluding the popular movies of ``user_a``.
    """

    def __init__(
        self, histories: DataFrame, min_overlap: int, users: DataFrame | None = None
    ):
        self._min_overlap = min_overlap
        histories = with_target_flag(histories, users)
        heavy_ratings = unpack_histories(histories.filter("NOT whole"), "chosen")
        self._prolific = heavy_ratings.selectExpr(
            "user_id AS user_b",
            "movie_id",
            "audience",
            "rating AS rating_b",
            "chosen AS seeks",
        )
        join_raters = _salted_join_raters
        if heavy_ratings.count() <= Limits.of(histories.sparkSession).broadcast_keys:
            join_raters = _broadcast_join_raters
            self._prolific = F.broadcast(self._prolific)
        ratings = unpack_histories(
            _with_popularity_threshold(histories, min_overlap),
            "chosen",
            "bar",
            "n_hits",
        )
        ratings = ratings.withColumnsRenamed(
            {"user_id": "user_a", "rating": "rating_a"}
        )
        self._hits = ratings.filter("audience > bar").select(
            "user_a", "movie_id", "rating_a"
        )
        probes = ratings.filter("audience <= bar")
        matches = join_raters(probes.filter("chosen"), self._prolific)
        if users is not None:
            non_target_matches = join_raters(
                probes.filter("NOT chosen"), self._prolific.filter("seeks")
            )
            matches = matches.unionByName(non_target_matches)
        self.meetings = matches.filter("whole OR user_a < user_b")

    def likely(self, **sum_exprs: str) -> DataFrame:
        """Return partial ``sums``, over ``meetings`` only, for the candidate pairs.

        A pair is a candidate if it would reach the minimum overlap with all popular movies shared.
        """
        agg_exprs = (F.expr(f"sum({sql}) AS {name}") for name, sql in sum_exprs.items())
        pairs = self.meetings.groupBy(*_USER_PAIR_KEY, "n_hits").agg(
            F.expr("count(*) AS n_shared"), *agg_exprs
        )
        return pairs.filter(f"n_shared + n_hits >= {self._min_overlap}")

    def sums(self, **sum_exprs: str) -> DataFrame:
        """Return (user_a, user_b, n_shared) and each expression summed over the shared movies.

        Expressions are SQL over ``rating_a`` and ``rating_b``. Without any, no rating is read.
        """
        candidates = checkpoint(self.likely(**sum_exprs))
        popular_matches = self._shared_hits(candidates.filter("n_hits > 0")).selectExpr(
            *_USER_PAIR_KEY,
            "1L AS n_shared",
            *(f"{sql} AS {name}" for name, sql in sum_exprs.items()),
        )
        agg_exprs = (F.sum(name).alias(name) for name in ("n_shared", *sum_exprs))
        pairs = (
            stack([candidates, popular_matches]).groupBy(_USER_PAIR_KEY).agg(*agg_exprs)
        )
        return pairs.filter(F.col("n_shared") >= self._min_overlap)

    def co_ratings(self) -> DataFrame:
        """Return (user_a, user_b, movie_id, rating_a, rating_b) for each movie that a pair shares."""
        pairs = checkpoint_lookup_table(self.sums().select(_USER_PAIR_KEY))
        matches = stack(
            [
                self.meetings.join(pairs, _USER_PAIR_KEY, "left_semi"),
                self._shared_hits(pairs),
            ]
        )
        return matches.select(*_USER_PAIR_KEY, "movie_id", "rating_a", "rating_b")

    def _shared_hits(self, pairs: DataFrame) -> DataFrame:
        popular_ratings = lookup_join(
            pairs.select(_USER_PAIR_KEY), self._hits, "user_a"
        )
        return popular_ratings.join(self._prolific, ["user_b", "movie_id"])


def _salted_join_raters(probes: DataFrame, heavy_ratings: DataFrame) -> DataFrame:
    """Join raters on a salted movie key. Both sides need the movie's rater count, ``audience``.

    The output can be far larger than the inputs, which Spark's skew handling does not anticipate.
    Movies with many raters are therefore salted by ``user_a``, and each heavy user's rating is
    replicated to every salt.
    """
    n_salts_sql = f"ceil(audience / {Limits.of(probes.sparkSession).tile_partners})"
    probes = probes.selectExpr("*", f"pmod(xxhash64(user_a), {n_salts_sql}) AS salt")
    heavy_ratings = heavy_ratings.selectExpr(
        "*", f"explode(sequence(0L, {n_salts_sql} - 1)) AS salt"
    )
    return probes.join(heavy_ratings, ["movie_id", "salt"]).drop("audience", "salt")


def _broadcast_join_raters(probes: DataFrame, heavy_ratings: DataFrame) -> DataFrame:
    """Broadcast variant of ``_salted_join_raters``. Probes are not shuffled, so need no salt."""
    return probes.join(heavy_ratings, "movie_id").drop("audience")


def _with_popularity_threshold(histories: DataFrame, min_overlap: int) -> DataFrame:
    """Add each user's popularity threshold, ``bar``, and their count of movies above it, ``n_hits``.

    The threshold is twice the smallest of the user's ``min_overlap`` largest rater counts, so no
    pair can reach the minimum overlap on popular movies alone. For a heavy user, the largest rater
    counts are merged from those of each slice.
    """
    top_counts_sql = f"slice(reverse(audiences), 1, {min_overlap})"
    unsliced = histories.filter(f"whole AND size(audiences) >= {min_overlap}")
    slices = histories.filter("NOT whole")
    rank = F.row_number().over(
        Window.partitionBy("user_id").orderBy(F.desc("audience"))
    )
    top_counts_per_user = (
        slices.selectExpr("user_id", f"explode({top_counts_sql}) AS audience")
        .withColumn("place", rank)
        .filter(F.col("place") <= min_overlap)
        .groupBy("user_id")
        .agg(F.collect_list("audience").alias("largest"))
    )
    slices = lookup_join(slices, top_counts_per_user, "user_id")
    return (
        stack([unsliced.withColumn("largest", F.expr(top_counts_sql)), slices])
        .withColumn("bar", 2 * F.array_min("largest"))
        .withColumn(
            "n_hits", F.expr("size(filter(largest, audience -> audience > bar))")
        )
    )
