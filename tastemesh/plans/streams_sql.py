"""DuckDB SQL equivalents of the final ``streams`` outputs, where expressible in SQL."""

from tastemesh.plans import inputs_sql as sql

_WEEK_MICROS = 7 * 86_400_000_000
_NEW_RATINGS = f"(SELECT DISTINCT * FROM rating_changes WHERE {sql.IS_VALID_RATING} AND NOT is_delete)"

INGESTED_LINES = sql.with_ctes(
    sql.FILE_RATINGS_CTE,
    """
    SELECT line_no, rating IS NOT NULL AS accepted, user_id, movie_id, rating
    FROM rating_lines LEFT JOIN good_ratings USING (line_no)""",
)

CURRENT_RATINGS = sql.with_ctes(sql.latest_ratings_cte(), "SELECT * FROM latest")

MEANS_AFTER_CHANGES = sql.with_ctes(
    sql.latest_ratings_cte(),
    sql.CHANGED_RATINGS_CTE,
    "SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating FROM changed GROUP BY 1",
)

DAILY_MOVIE_RATINGS = f"""
    SELECT movie_id, {sql.utc_date("rated_at")} AS rated_on,
           count(*) AS n_ratings, avg(rating) AS mean_rating
    FROM (SELECT DISTINCT user_id, movie_id, rating, rated_at FROM ratings
          WHERE {sql.IS_VALID_RATING} AND epoch_us(received_at) - epoch_us(rated_at) <= {_WEEK_MICROS})
    GROUP BY 1, 2"""

REQUEST_SCORES = sql.with_ctes(
    sql.VALID_VECTORS_CTE,
    """
    SELECT DISTINCT request_id, user_id, movie_id,
           CASE WHEN user_id IS NULL OR movie_id IS NULL THEN 'invalid'
                WHEN x.features IS NULL THEN 'unknown_user'
                WHEN y.features IS NULL THEN 'unknown_movie'
                ELSE 'scored' END AS status,
           list_dot_product(x.features, y.features) AS score
    FROM score_requests LEFT JOIN x USING (user_id) LEFT JOIN y USING (movie_id)""",
)

FIRST_FEEDBACK = f"""
    SELECT request_id, r.user_id, r.movie_id, change_id, rating,
           (epoch_us(changed_at) - epoch_us(requested_at)) // 1000000 AS delay_seconds
    FROM (FROM score_requests WHERE {sql.HAS_IDS}) r
    LEFT JOIN {_NEW_RATINGS} c ON c.user_id = r.user_id AND c.movie_id = r.movie_id
        AND epoch_us(changed_at) - epoch_us(requested_at) BETWEEN 0 AND {_WEEK_MICROS}
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY changed_at, change_id) = 1"""

DAILY_ACCURACY = sql.with_ctes(
    sql.latest_ratings_cte(),
    sql.model("latest"),
    sql.predictions_cte(_NEW_RATINGS),
    f"""
    SELECT {sql.utc_date("changed_at")} AS changed_on, {sql.ERROR_METRICS}
    FROM predictions GROUP BY 1""",
)
