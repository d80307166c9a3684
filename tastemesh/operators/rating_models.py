"""Additional factor models: explicit rating prediction and implicit-feedback recommendation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.operators.als import fit_als
from tastemesh.operators.factors import random_vectors, score_pairs
from tastemesh.operators.keyed import lookup_join
from tastemesh.operators.losses import ImplicitFeedbackLoss, RatedCellsLoss
from tastemesh.operators.ratings import PAIR_KEY
from tastemesh.operators.retrieval import top_movies
from tastemesh.settings import MAX_RATING, ITERATIONS, TOP_N, MIN_RATING
from tastemesh.sources.workspace import checkpoint


def predict_ratings(
    train: DataFrame,
    pairs: DataFrame,
    loss: RatedCellsLoss = RatedCellsLoss(),
    damping: float = 5.0,
    iterations: int = 6,
) -> DataFrame:
    """Add a ``prediction`` on the rating scale to each pair, trained on observed ratings only.

    The prediction is the global mean, plus a movie bias and a user bias, plus factors fitted to the
    residuals. Each bias is a mean deviation, shrunk by ``damping`` pseudo-ratings of zero deviation.
    The bias and factors of an unseen user or movie count as zero.
    """
    global_mean = train.agg(F.avg("rating")).first()[0]
    baseline = F.lit(
        (MIN_RATING + MAX_RATING) / 2 if global_mean is None else global_mean
    )
    train_baselines, pair_baselines = train.withColumn(
        "level", baseline
    ), pairs.withColumn("level", baseline)
    bias = (F.sum(F.col("rating") - F.col("level")) / (F.count("*") + damping)).alias(
        "offset"
    )
    for key in ("movie_id", "user_id"):
        biases = checkpoint(train_baselines.groupBy(key).agg(bias))
        train_baselines, pair_baselines = (
            _add_bias(df, biases, key) for df in (train_baselines, pair_baselines)
        )
    residuals = checkpoint(
        train_baselines.selectExpr(*PAIR_KEY, "rating - level AS rating")
    )
    model = fit_als(residuals, loss, iterations, _init_centred_vectors)
    raw_prediction = F.col("level") + F.coalesce("score", F.lit(0.0))
    prediction = F.greatest(
        F.lit(MIN_RATING), F.least(F.lit(MAX_RATING), raw_prediction)
    )
    scored = score_pairs(pair_baselines, model.users(), model.movies(), loss.rank)
    return scored.select(*pairs.columns, prediction.alias("prediction"))


def recommend_implicit(
    rated: DataFrame,
    n: int = TOP_N,
    loss: ImplicitFeedbackLoss = ImplicitFeedbackLoss(),
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Return (user_id, rank, movie_id, score) for the unrated movies each user is likeliest to rate.

    Only the presence of a pair in ``rated`` is used, not its rating.
    """
    interactions = rated.select(*PAIR_KEY, F.lit(1.0).alias("rating"))
    model = fit_als(interactions, loss, iterations, _init_centred_vectors)
    return top_movies(model.users(), model.movies(), interactions, n)


def _add_bias(df: DataFrame, biases: DataFrame, key: str) -> DataFrame:
    joined = lookup_join(df, biases, key, "left")
    return joined.withColumn("level", F.expr("level + coalesce(offset, 0)")).drop(
        "offset"
    )


def _init_centred_vectors(ids: DataFrame, rank: int) -> DataFrame:
    centred = F.transform("features", lambda x: x - 0.5)
    return random_vectors(ids, rank).withColumn("features", centred)
