"""Size-aware overlap join: find users who may share enough movies, without shuffling rating values.

Users are partitioned into *blocks* with similar tastes. Blocks are ordered, and each pair is
assigned to the earlier of its two blocks, so it is compared only once. A block's *partners* are the
users in later blocks who pass a candidate filter against at least one of its members. The filter
depends on history size (Deng, Tao and Li, 2018): ``signatures`` if both histories are short, and
``postings`` if either is long. A block of highly overlapping short histories would repeat the same
signature tests many times, so it also uses postings.

Blocks of long histories sort first, so in a mixed pair it is the short history that is shuffled.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.operators.histories import with_target_flag
from tastemesh.operators.keyed import checkpoint_lookup_table, lookup_join, stack
from tastemesh.operators.postings import (
    TESTS_PER_POSTING,
    select_postings_blocks,
    posting_partners,
)
from tastemesh.operators.signatures import signature_partners
from tastemesh.operators.tiles import BlockSplitter
from tastemesh.parallel import run_concurrently
from tastemesh.settings import Limits
from tastemesh.sources.workspace import checkpoint_with

# Block id for non-target users. Long histories get negative ids, and short ones the ids in between.
_NON_TARGET_BLOCK = 2**62
_TARGET_BLOCK_FILTER = f"block < {_NON_TARGET_BLOCK}"


class HistoryBlocks:
    """Unsliced histories, partitioned into blocks.

    Args:
        users: the target ``user_id`` values to find partners for; defaults to all users.

    Attributes:
        everyone: all histories, each with its ``block``. Target users also have a ``home``, which
            identifies their cluster (``circle``), or one part of a large cluster. Each ``home``
            has one block for long histories and one for short histories.
    """

    def __init__(self, histories: DataFrame, users: DataFrame | None = None):
        limits = Limits.of(histories.sparkSession)
        self._all_chosen = users is None
        self._is_short = f"size(movie_ids) <= {limits.short_history}"
        flagged = with_target_flag(histories, users)
        cluster_splitter = BlockSplitter(
            flagged.filter("chosen"), limits.block_users, key="circle"
        )
        home_sql = f"if(chosen, pmod(xxhash64(circle, part), {_NON_TARGET_BLOCK}), NULL) AS home"
        block_sql = f"coalesce(home - if({self._is_short}, 0, {_NON_TARGET_BLOCK}), {_NON_TARGET_BLOCK}) AS block"
        assigned = cluster_splitter.divide(flagged, "user_id").selectExpr(
            *histories.columns, home_sql
        )
        self.everyone = assigned.selectExpr("*", block_sql)

    def partners(self, min_overlap: int, miss_rate: float = 0.0) -> DataFrame:
        """Return distinct (block, user_id) candidates from later blocks.

        They include every user who shares ``min_overlap`` movies with a member of the block.

        Args:
            miss_rate: the maximum probability of missing a pair of two short histories.
        """
        histories = self._with_methods(min_overlap)
        short_histories = histories.filter(self._is_short)
        # Blocks that use signatures need postings only to find long histories of non-target users.
        postings_filter = "NOT signs" if self._all_chosen else _TARGET_BLOCK_FILTER
        candidates = run_concurrently(
            short_histories.sparkSession,
            partial(
                signature_partners,
                short_histories,
                f"signs AND {_TARGET_BLOCK_FILTER}",
                min_overlap,
                miss_rate,
            ),
            partial(posting_partners, histories, postings_filter, "signs", min_overlap),
        )
        return stack(candidates).distinct()

    def _with_methods(self, min_overlap: int) -> DataFrame:
        """Checkpoint all users' movies and add ``signs``, true if their block uses signatures.

        The per-block cost comparison is skipped if the signature tests cost no more than sending
        one posting per rating.
        """
        prefix_sql = f"slice(audiences, 1, size(audiences) - {min_overlap - 1})"
        histories, n_tests, n_ratings = checkpoint_with(
            self.everyone.select("block", "user_id", "movie_ids", "audiences"),
            f"sum(if({self._is_short}, aggregate({prefix_sql}, 0D, (sum, next) -> sum + next), 0))",
            "sum(size(movie_ids))",
        )
        if not n_ratings or n_tests <= TESTS_PER_POSTING * n_ratings:
            return histories.withColumn("signs", F.expr(self._is_short))
        postings_blocks = select_postings_blocks(
            histories.filter(f"{self._is_short} AND {_TARGET_BLOCK_FILTER}"),
            min_overlap,
        )
        postings_blocks = checkpoint_lookup_table(
            postings_blocks.withColumn("signs", F.lit(False))
        )
        uses_signatures = F.coalesce("signs", F.expr(self._is_short))
        return lookup_join(histories, postings_blocks, "block", "left").withColumn(
            "signs", uses_signatures
        )
