"""Data profiling and quality checks for the ratings log and movie catalogue, before model fitting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.functions.columns import is_finite, pair_count
from tastemesh.operators.keyed import stack, union_with_labels
from tastemesh.operators.ratings import (
    PAIR_KEY,
    has_ids,
    get_rated_pairs,
    compute_rating_means,
    filter_valid_ratings,
)
from tastemesh.settings import MAX_RATING, MIN_RATING

ACTIVITY_PERCENTILES = (10, 25, 50, 75, 90, 95, 99)


def summarize_dataset(ratings_log: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return one row with the rating, user and movie counts, and the rating matrix density."""
    is_valid = has_ids() & is_finite("rating")
    pairs = ratings_log.groupBy(
        *[F.when(is_valid, F.col(key)).alias(key) for key in PAIR_KEY]
    ).count()
    log_counts = pairs.selectExpr(
        "coalesce(sum(count), 0) AS n_rating_rows",
        "count(user_id) AS n_ratings",
        "count(DISTINCT user_id) AS n_users",
        "count(DISTINCT movie_id) AS n_rated_movies",
    )
    catalogue_counts = catalogue.selectExpr(
        "count(*) AS n_movie_rows", "count(DISTINCT movie_id) AS n_movies"
    )
    combined = stack([log_counts, catalogue_counts])
    counts = combined.select([F.max(name).alias(name) for name in combined.columns])
    n_cells = F.col("n_users").cast("double") * F.col("n_rated_movies")
    return counts.withColumn("density", F.try_divide("n_ratings", n_cells))


def audit_quality(ratings_log: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return (check_name, n_rows, share) for the rows that fail each data quality check."""
    in_range = F.col("rating").between(MIN_RATING, MAX_RATING)
    row_checks = ratings_log.agg(
        F.count("*").alias("total"),
        F.count_if(F.isnull("user_id")).alias("null_user"),
        F.count_if(F.isnull("movie_id")).alias("null_movie"),
        F.count_if(F.isnull("rated_at")).alias("null_time"),
        F.count_if(F.isnull("rating") | ~is_finite("rating")).alias("unusable_rating"),
        F.count_if(is_finite("rating") & ~in_range).alias("off_scale"),
    )
    n_duplicates = F.sum(F.when(has_ids(), F.col("count") - 1)).alias("repeats")
    key_checks = (
        ratings_log.groupBy(PAIR_KEY)
        .count()
        .groupBy("movie_id")
        .agg(F.sum("count").alias("n"), n_duplicates)
        .join(
            catalogue.selectExpr("movie_id", "true AS known").distinct(),
            "movie_id",
            "left",
        )
        .selectExpr(
            "sum(n) AS total",
            "sum(n) FILTER (WHERE movie_id IS NOT NULL AND known IS NULL) AS unknown_movie",
            "sum(repeats) AS repeated_pair",
        )
    )
    catalogue_checks = catalogue.selectExpr(
        "count(*) AS total",
        "count(*) - count(DISTINCT movie_id) AS repeated_movie",
        "count_if(title IS NULL OR trim(title) = '') AS missing_title",
    )
    check_dfs = row_checks, key_checks, catalogue_checks
    checks = stack(
        [df.unpivot("total", None, "check_name", "n_rows") for df in check_dfs]
    ).fillna(0)
    return checks.selectExpr(
        "check_name", "n_rows", "try_divide(n_rows, total) AS share"
    )


def find_duplicate_pairs(ratings_log: DataFrame) -> DataFrame:
    """Pairs that were rated more than once: how often, how differently, and which rating counts."""
    value_counts = (
        filter_valid_ratings(ratings_log)
        .groupBy(*PAIR_KEY, "rating")
        .agg(F.count("*").alias("copies"), F.max("rated_at").alias("rated_at"))
    )
    pairs = value_counts.groupBy(PAIR_KEY).agg(
        F.sum("copies").alias("n_rows"),
        F.count("*").alias("n_values"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.max(F.struct("rated_at", "rating"))["rating"].alias("kept_rating"),
    )
    return pairs.filter("n_rows > 1")


def compute_movie_stats(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Compute the rater count, mean rating and rater pair count per rated or catalogued movie."""
    catalogue = titles.withColumn("listed", F.lit(True))
    n_raters = F.coalesce("n_ratings", F.lit(0))
    return catalogue.join(
        compute_rating_means(ratings, "movie_id"), "movie_id", "full"
    ).select(
        "movie_id",
        "title",
        F.isnotnull("listed").alias("in_catalogue"),
        n_raters.alias("n_raters"),
        "mean_rating",
        pair_count(n_raters).alias("rater_pairs"),
    )


def compute_activity_quantiles(
    ratings_log: DataFrame, percentiles: Sequence[int] = ACTIVITY_PERCENTILES
) -> DataFrame:
    """Return (side, pct, n_ids, n_ratings): percentiles of the rating count per user and per movie.

    They are approximated with mergeable sketches, with a rank error of at most 1/10,000 of the ids.
    """
    pairs = get_rated_pairs(ratings_log)
    quantiles = F.percentile_approx(
        "count", [pct / 100 for pct in percentiles], accuracy=10_000
    )
    agg_exprs = F.count("*").alias("n_ids"), quantiles.alias("quantiles")
    summaries = {
        entity: pairs.groupBy(f"{entity}_id").count().agg(*agg_exprs)
        for entity in ("user", "movie")
    }
    return (
        union_with_labels("side", summaries)
        .select("*", F.posexplode(F.lit(list(percentiles))).alias("place", "pct"))
        .selectExpr("side", "pct", "n_ids", "quantiles[place] AS n_ratings")
    )


def compute_overlap_histogram(
    ratings: DataFrame, overlap_counts: DataFrame
) -> DataFrame:
    """Return (n_shared, n_pairs) for all user pairs, given counts of those with enough overlap.

    The remaining pairs go in bucket 0. They are nearly all pairs, so they are counted by subtraction.
    """
    deltas = overlap_counts.selectExpr(
        "stack(2, n_shared, n_pairs, 0L, -n_pairs) AS (n_shared, n)"
    )
    all_pairs = ratings.agg(F.lit(0), pair_count(F.countDistinct("user_id")))
    return deltas.union(all_pairs).groupBy("n_shared").agg(F.sum("n").alias("n_pairs"))
