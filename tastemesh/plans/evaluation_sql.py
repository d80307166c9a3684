"""DuckDB SQL reference implementations of the ``evaluation`` queries."""

from tastemesh.plans import inputs_sql as sql

_SPLIT_CTES = (sql.latest_ratings_cte(), sql.split())
_PREDICTION_CTES = (sql.model("train"), sql.predictions_cte("held_out"))


def _union_all(statements) -> str:
    return " UNION ALL ".join(f"({statement})" for statement in statements)


ERROR_CURVE = sql.with_ctes(
    sql.FILE_RATINGS_CTE,
    sql.split("file_ratings"),
    sql.model("train"),
    " sizes AS (SELECT range::INT AS k FROM range(10, 201, 10))",
    sql.predictions_cte("(FROM held_out CROSS JOIN sizes)", counts="v.rank <= a.k"),
    f"""
    SELECT k, count(rating) AS n, {sql.RMSE}
    FROM sizes LEFT JOIN predictions USING (k) GROUP BY 1""",
)

VALIDATION_ERRORS = sql.with_ctes(
    *_SPLIT_CTES,
    *_PREDICTION_CTES,
    "SELECT user_id, movie_id, rating, prediction, prediction - rating AS error FROM predictions",
)

PREDICTIONS_AND_MEANS = sql.with_ctes(
    *_SPLIT_CTES,
    *_PREDICTION_CTES,
    """
    SELECT rating, prediction, mean_rating AS user_mean, movie_mean,
           (SELECT avg(rating) FROM train) AS global_mean
    FROM predictions LEFT JOIN means USING (user_id)
    LEFT JOIN (SELECT movie_id, avg(rating) AS movie_mean FROM train GROUP BY 1)
        USING (movie_id)""",
)

ACCURACY_BY_MODEL = sql.with_ctes(
    f" inputs AS ({PREDICTIONS_AND_MEANS})",
    _union_all(
        f"""
        SELECT '{model_name}' AS model, {sql.ERROR_METRICS}
        FROM (SELECT rating, {prediction_expr} AS prediction FROM inputs)"""
        for model_name, prediction_expr in {
            "neighbours": "prediction",
            "user_mean": "coalesce(user_mean, global_mean)",
            "movie_mean": "coalesce(movie_mean, global_mean)",
            "global_mean": "global_mean",
        }.items()
    ),
)

ERROR_AND_COVERAGE_GRID = sql.with_ctes(
    *_SPLIT_CTES,
    " sizes AS (SELECT unnest([10, 50, 200]) AS k)",
    _union_all(
        sql.with_ctes(
            sql.model("train", min_overlap=min_overlap),
            sql.predictions_cte(
                "(FROM held_out CROSS JOIN sizes)", counts="v.rank <= a.k"
            ),
            f"""
            SELECT {min_overlap} AS min_overlap, k, {sql.RMSE}, avg((weight <> 0)::INT) AS coverage
            FROM sizes LEFT JOIN predictions USING (k) GROUP BY k""",
        )
        for min_overlap in (10, 15, 20)
    ),
)

ACCURACY_BY_ACTIVITY = sql.with_ctes(
    *_SPLIT_CTES,
    *_PREDICTION_CTES,
    f"""
    SELECT list_max([low FOR low IN [0, 1, 10, 20, 50, 100] IF low <= coalesce(n_ratings, 0)])
               AS min_ratings,
           {sql.ERROR_METRICS}
    FROM predictions LEFT JOIN means USING (user_id) GROUP BY 1""",
)

RANKING_QUALITY = sql.with_ctes(
    *_SPLIT_CTES,
    sql.model("train"),
    sql.lists("scores ANTI JOIN train USING (user_id, movie_id)"),
    """
    SELECT count(DISTINCT user_id) AS n_users,
           count(DISTINCT user_id) FILTER (user_id IN (SELECT user_id FROM lists)) AS n_served,
           count(rank) AS n_hits, n_hits / nullif(5 * n_users, 0) AS precision_at_5,
           n_hits / nullif(count(*), 0) AS recall_at_5
    FROM held_out LEFT JOIN lists USING (user_id, movie_id) WHERE rating >= 4""",
)

ACCURACY_BY_FOLD = sql.with_ctes(
    sql.latest_ratings_cte(),
    _union_all(
        sql.with_ctes(
            f" train AS (FROM latest WHERE {sql.PAIR_HASH} % 5 <> {fold})",
            f" held_out AS (FROM latest WHERE {sql.PAIR_HASH} % 5 = {fold})",
            *_PREDICTION_CTES,
            f"SELECT {fold} AS fold, {sql.ERROR_METRICS} FROM predictions",
        )
        for fold in range(5)
    ),
)

ACCURACY_BY_LATER_MONTH = sql.with_ctes(
    f" dated AS (SELECT *, {sql.utc_date('rated_at')} < DATE '2024-07-01' AS early FROM ratings)",
    sql.latest_ratings_cte("(FROM dated WHERE early)", "train"),
    sql.latest_ratings_cte(
        "(FROM dated ANTI JOIN train USING (user_id, movie_id) WHERE NOT early)",
        "held_out",
    ),
    *_PREDICTION_CTES,
    f"""
    SELECT date_trunc('month', {sql.utc_date("rated_at")})::DATE AS month_start, {sql.ERROR_METRICS}
    FROM predictions GROUP BY 1""",
)

# Mean-centred ratings have zero mean, so their deviations equal those of the raw ratings.
ACCURACY_BY_MEASURE = sql.with_ctes(
    *_SPLIT_CTES,
    " levels AS (SELECT user_id, avg(rating) AS level FROM train GROUP BY 1)",
    _union_all(
        sql.with_ctes(
            f"""
            shifted AS (
                SELECT user_id, movie_id, rating - {offset_expr} AS rating
                FROM train JOIN levels USING (user_id)),
            asked AS (
                SELECT user_id, movie_id, rating - coalesce({offset_expr}, 0) AS rating
                FROM held_out LEFT JOIN levels USING (user_id))""",
            sql.model("shifted"),
            sql.predictions_cte("asked", weight="round(v.similarity, 9)"),
            f"SELECT '{measure}' AS measure, {sql.ERROR_METRICS} FROM predictions",
        )
        for measure, offset_expr in {"raw": "0", "centred": "level"}.items()
    ),
)

CALIBRATION = sql.with_ctes(
    *_SPLIT_CTES,
    *_PREDICTION_CTES,
    """
    SELECT CASE WHEN weight <> 0 THEN 'neighbours' WHEN n_ratings > 0 THEN 'user_mean'
                ELSE 'unknown_user' END AS source,
           floor(round(prediction, 9) * 2 + 0.5) / 2 AS stars, count(*) AS n,
           avg(prediction) AS mean_prediction, avg(rating) AS mean_rating
    FROM predictions LEFT JOIN means USING (user_id) GROUP BY 1, 2""",
)

_PREDICTIONS_BY_ROLE = _union_all(
    sql.with_ctes(
        f" known(user_id, movie_id, rating) AS (SELECT {id_cols}, rating FROM train)",
        f" asked(user_id, movie_id, rating) AS (SELECT {id_cols}, rating FROM held_out)",
        sql.model("known"),
        sql.predictions_cte("asked"),
        f"SELECT '{role}' AS neighbours_of, [{id_cols}] AS pair, * FROM predictions",
    )
    for role, id_cols in {
        "users": "user_id, movie_id",
        "movies": "movie_id, user_id",
    }.items()
)

ACCURACY_BY_ROLE = sql.with_ctes(
    *_SPLIT_CTES,
    f"""
    by_role AS (
        SELECT *, bool_and(weight <> 0) OVER (PARTITION BY pair) AS common
        FROM ({_PREDICTIONS_BY_ROLE}))""",
    f"""
    SELECT neighbours_of, {sql.ERROR_METRICS}, avg((weight <> 0)::INT) AS coverage,
           count(*) FILTER (common) AS n_common,
           sqrt(avg(pow(prediction - rating, 2)) FILTER (common)) AS common_rmse
    FROM (VALUES ('users'), ('movies')) roles(neighbours_of)
    LEFT JOIN by_role USING (neighbours_of) GROUP BY 1""",
)
