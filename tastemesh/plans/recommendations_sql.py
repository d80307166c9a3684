"""DuckDB SQL equivalents of the ``recommendations`` queries."""

from tastemesh.plans import inputs_sql as sql
from tastemesh.plans.evaluation_sql import ERROR_CURVE

_MODEL_CTES = (sql.latest_ratings_cte(), sql.model("latest"))
_UNSEEN_RECOMMENDATIONS_CTE = sql.lists(
    "scores ANTI JOIN latest USING (user_id, movie_id)"
)
_SELECT_WITH_TITLES = """
    SELECT user_id, rank, movie_id, score, title FROM lists LEFT JOIN titles USING (movie_id)"""

RECOMMENDATIONS_FROM_FILES = sql.with_ctes(
    sql.FILE_RATINGS_CTE,
    sql.FILE_TITLES_CTE,
    sql.split("file_ratings"),
    sql.model("train"),
    sql.lists(),
    _SELECT_WITH_TITLES,
)

REQUESTED_PREDICTIONS = sql.with_ctes(
    *_MODEL_CTES,
    sql.predictions_cte(f"(SELECT DISTINCT * FROM score_requests WHERE {sql.HAS_IDS})"),
    "SELECT request_id, user_id, movie_id, prediction, n_raters FROM predictions",
)

CANDIDATE_SCORES = sql.with_ctes(*_MODEL_CTES, "SELECT * FROM scores")

UNSEEN_RECOMMENDATIONS = sql.with_ctes(
    *_MODEL_CTES,
    _UNSEEN_RECOMMENDATIONS_CTE,
    sql.TITLES_CTE,
    """
    SELECT user_id, rank, movie_id, score, support, title
    FROM lists LEFT JOIN titles USING (movie_id)""",
)

RECOMMENDATIONS_FOR_REQUESTERS = sql.with_ctes(
    *_MODEL_CTES,
    sql.lists(),
    sql.TITLES_CTE,
    f"{_SELECT_WITH_TITLES} SEMI JOIN score_requests USING (user_id)",
)

RECOMMENDATIONS_WITH_FALLBACK = sql.with_ctes(
    *_MODEL_CTES,
    """
    everyone AS (SELECT user_id FROM ratings UNION SELECT user_id FROM score_requests),
    audiences AS (SELECT movie_id, count(*) AS n FROM latest GROUP BY 1)""",
    """
    SELECT user_id, row_number() OVER (
               PARTITION BY user_id
               ORDER BY round(score, 9) DESC NULLS LAST, if(score IS NULL, -n, 0), movie_id
           )::INT AS rank,
           movie_id, score, if(score IS NULL, 'popular', 'neighbours') AS source
    FROM everyone CROSS JOIN audiences
    ANTI JOIN latest USING (user_id, movie_id)
    LEFT JOIN scores USING (user_id, movie_id)
    WHERE user_id IS NOT NULL QUALIFY rank <= 5""",
)

EXPLANATIONS = sql.with_ctes(
    *_MODEL_CTES,
    sql.lists(),
    """
    SELECT user_id, lists.rank, row_number() OVER (
               PARTITION BY user_id, movie_id
               ORDER BY round(similarity * rating / weight, 9) DESC, neighbour_id
           )::INT AS reason_no,
           movie_id, neighbour_id, similarity, rating, similarity * rating / weight AS contribution
    FROM lists JOIN votes USING (user_id, movie_id) QUALIFY reason_no <= 3""",
)

RECOMMENDATION_TEXT_REPORT = sql.with_ctes(
    *_MODEL_CTES,
    sql.lists(),
    sql.TITLES_CTE,
    f"SELECT user_id, list(title ORDER BY rank) AS titles FROM ({_SELECT_WITH_TITLES}) GROUP BY 1",
)

TUNED_RECOMMENDATIONS = sql.with_ctes(
    f" best AS (SELECT k FROM ({ERROR_CURVE}) ORDER BY round(rmse, 9), k LIMIT 1)",
    sql.FILE_RATINGS_CTE,
    sql.split("file_ratings"),
    sql.model("train", k="(SELECT k FROM best)"),
    sql.lists(),
    "SELECT user_id, rank, movie_id, score, (SELECT k FROM best) AS k FROM lists",
)

HYBRID_RECOMMENDATIONS = sql.with_ctes(
    *_MODEL_CTES,
    sql.VALID_VECTORS_CTE,
    """
    proposed AS (
        SELECT user_id, movie_id, support, list_dot_product(x.features, y.features) AS score
        FROM (SELECT user_id, movie_id, count(*)::INT AS support FROM votes GROUP BY 1, 2)
        ANTI JOIN latest USING (user_id, movie_id)
        JOIN x USING (user_id) JOIN y USING (movie_id))""",
    sql.lists("proposed"),
    "SELECT user_id, rank, movie_id, score, support FROM lists",
)

RECOMMENDATION_CHANGES = sql.with_ctes(
    sql.latest_ratings_cte(),
    sql.CHANGED_RATINGS_CTE,
    f" earlier AS ({sql.with_ctes(sql.model('latest'), sql.lists(), 'FROM lists')})",
    f" later AS ({sql.with_ctes(sql.model('changed'), sql.lists(), 'FROM lists')})",
    """
    SELECT user_id, movie_id, 'added' AS change_kind, rank
    FROM later ANTI JOIN earlier USING (user_id, movie_id)
    UNION ALL
    SELECT user_id, movie_id, 'removed', rank
    FROM earlier ANTI JOIN later USING (user_id, movie_id)""",
)

EXPOSURE = sql.with_ctes(
    *_MODEL_CTES,
    sql.lists(),
    """
    SELECT movie_id, n_raters, count(rank) AS n_listed, count(*) FILTER (rank = 1) AS n_first,
           count(rating) AS n_seen, count(*) FILTER (support = 1) AS n_single
    FROM (SELECT movie_id, count(*) AS n_raters FROM latest GROUP BY 1)
    LEFT JOIN lists USING (movie_id) LEFT JOIN latest USING (user_id, movie_id) GROUP BY ALL""",
)
