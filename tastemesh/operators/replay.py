"""Point-in-time request replay: each request is scored from its user's ratings at that time.

No request is joined with its user's full history of ratings or changes. A user vector is linear in
the ratings, so each change becomes a delta, and the deltas are summed cumulatively per user.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemesh.functions.columns import time_slot
from tastemesh.operators.factors import compute_gram, compute_influence_vectors
from tastemesh.operators.keyed import (
    broadcast_if_small,
    checkpoint_lookup_table,
    lookup_join,
    stack,
)
from tastemesh.operators.losses import AllCells
from tastemesh.operators.ratings import (
    CHANGE_ORDER,
    PAIR_KEY,
    has_ids,
    filter_valid_changes,
)
from tastemesh.sources.workspace import checkpoint

TIME_BUCKET_SECONDS = 600


def replay_requests(
    requests: DataFrame,
    ratings: DataFrame,
    changes: DataFrame,
    movies: DataFrame,
    loss: AllCells = AllCells(),
) -> DataFrame:
    """Score each request that has a user id and a movie id, deduplicating retries.

    A request's history is the user's ``ratings`` after the ``changes`` made strictly before it. The
    result has that history's ``n_ratings``, its ``own_rating`` of the movie if any, and the
    ``score`` of the vector fitted to it; ``stale_score`` is the score with no changes applied. Both
    scores are null for a movie that is missing from ``movies``, the table of valid vectors.
    """
    requests = requests.filter(has_ids()).selectExpr(
        "request_id", *PAIR_KEY, "requested_at AS moment"
    )
    requests = checkpoint(requests.distinct())
    users = checkpoint_lookup_table(requests.select("user_id").distinct())
    ratings = checkpoint(lookup_join(ratings, users, "user_id", "left_semi"))
    changes = lookup_join(filter_valid_changes(changes), users, "user_id", "left_semi")
    transitions = checkpoint(_build_rating_transitions(ratings, changes, requests))

    gram = compute_gram(movies, loss.rank)
    sum_columns = [f"sum_{p}" for p in range(loss.rank)]
    movie_vectors = broadcast_if_small(movies, gram.n_vectors)

    def compute_terms(
        df: DataFrame, count_sql: str, rating_sql: str, *keys: str
    ) -> DataFrame:
        products = (
            f"({rating_sql}) * features[{p}] AS {name}"
            for p, name in enumerate(sum_columns)
        )
        return lookup_join(df, movie_vectors, "movie_id", "left").selectExpr(
            *keys, f"{count_sql} AS n", *products
        )

    def build_score_sql(*prefixes: str) -> str:
        totals = (
            " + ".join(f"nvl({prefix}{name}, 0)" for prefix in prefixes)
            for name in sum_columns
        )
        return " + ".join(
            f"({total}) * features[{p}]" for p, total in enumerate(totals)
        )

    deltas = "int(isnotnull(new)) - int(isnotnull(old))", "nvl(new, 0) - nvl(old, 0)"
    cumulative_deltas = aggregate_prior_events(
        compute_terms(transitions, *deltas, "user_id", "moment"), ["user_id"], F.sum
    )
    totals = (F.sum(name).alias(f"stale_{name}") for name in ("n", *sum_columns))
    stale_totals = (
        compute_terms(ratings, "1", "rating", "user_id").groupBy("user_id").agg(*totals)
    )
    joined = requests.join(transitions, [*PAIR_KEY, "moment"]).join(
        checkpoint(cumulative_deltas), ["user_id", "moment"]
    )
    # The system is symmetric, so one solve per movie covers the histories of all its requests.
    influence_vectors = broadcast_if_small(
        compute_influence_vectors(movies, loss, gram), gram.n_vectors
    )
    joined = lookup_join(
        lookup_join(joined, stale_totals, "user_id", "left"),
        influence_vectors,
        "movie_id",
        "left",
    )
    return joined.selectExpr(
        "request_id",
        *PAIR_KEY,
        "nvl(stale_n, 0) + nvl(n, 0) AS n_ratings",
        "old AS own_rating",
        f"{build_score_sql('stale_', '')} AS score",
        f"{build_score_sql('stale_')} AS stale_score",
    )


def aggregate_prior_events(
    events: DataFrame, keys: Sequence[str], agg_func: Callable[[str], Column]
) -> DataFrame:
    """For each key and ``moment``, aggregate every other column over the strictly earlier events.

    ``agg_func`` must be an aggregate that can be applied to its own results, such as sum or max.
    Time is split into short buckets, so that a hot key spreads over many tasks; each bucket starts
    with one carry-over row that aggregates all earlier buckets.
    """
    value_columns = [name for name in events.columns if name not in (*keys, "moment")]
    aggregates = [agg_func(name).alias(name) for name in value_columns]

    def aggregate_preceding(partition_by: Sequence[str], order_by: str) -> list:
        window = Window.partitionBy(*partition_by).orderBy(order_by)
        window = window.rowsBetween(Window.unboundedPreceding, -1)
        return [
            *partition_by,
            order_by,
            *(agg_func(name).over(window).alias(name) for name in value_columns),
        ]

    per_timestamp = events.groupBy(*keys, "moment").agg(*aggregates)
    per_timestamp = checkpoint(
        per_timestamp.withColumn("slot", time_slot("moment", TIME_BUCKET_SECONDS))
    )
    carry_overs = (
        per_timestamp.groupBy(*keys, "slot")
        .agg(*aggregates)
        .select(aggregate_preceding(keys, "slot"))
    )
    cumulative = stack([per_timestamp, carry_overs]).select(
        aggregate_preceding([*keys, "slot"], "moment")
    )
    return cumulative.filter("moment IS NOT NULL").drop("slot")


def _build_rating_transitions(
    ratings: DataFrame, changes: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return each pair's ``old`` and ``new`` rating (null if unrated) at each change or request."""
    latest_change = F.max(
        F.struct(*CHANGE_ORDER, F.expr("if(is_delete, NULL, rating) AS rating"))
    )
    changes = changes.groupBy(*PAIR_KEY, F.expr("changed_at AS moment")).agg(
        latest_change.alias("change")
    )
    prior_changes = aggregate_prior_events(
        stack([changes, requests.drop("request_id")]), PAIR_KEY, F.max
    )
    transitions = prior_changes.withColumnRenamed("change", "last").join(
        changes, [*PAIR_KEY, "moment"], "left"
    )
    return transitions.join(ratings, PAIR_KEY, "left").selectExpr(
        *PAIR_KEY,
        "moment",
        "if(last IS NULL, rating, last.rating) AS old",
        "if(change IS NULL, old, change.rating) AS new",
    )
