"""DuckDB equivalents of the ``vectors`` queries that can be expressed in SQL."""

from tastemesh.plans import inputs_sql as sql

_CELLS_CTE = """
    cells AS NOT MATERIALIZED (
        SELECT user_id, movie_id, rating, list_dot_product(x.features, y.features) AS score
        FROM x CROSS JOIN y LEFT JOIN latest USING (user_id, movie_id))"""

INITIAL_FACTORS = f"""
    SELECT movie_id, range::INT AS factor_no,
           ('0x' || md5('init:42:' || movie_id || ':' || range)[:8])::BIGINT / pow(2, 32) AS weight
    FROM (SELECT DISTINCT movie_id FROM ratings WHERE {sql.IS_VALID_RATING}) CROSS JOIN range(15)"""

REGULARISED_GRAMS = sql.with_ctes(
    sql.VALID_VECTORS_CTE,
    """
    SELECT side, r.range::INT AS row_no, c.range::INT AS col_no,
           coalesce(sum(features[r.range + 1] * features[c.range + 1]), 0)
               + if(r.range = c.range, 0.001 * count(features), 0) AS entry
    FROM (VALUES ('user'), ('movie')) sides(side) CROSS JOIN range(15) r CROSS JOIN range(15) c
    LEFT JOIN (SELECT 'user' AS side, features FROM x UNION ALL SELECT 'movie', features FROM y)
        USING (side)
    GROUP BY side, r.range, c.range""",
)

RECONSTRUCTION_ERROR = sql.with_ctes(
    sql.latest_ratings_cte(),
    sql.VALID_VECTORS_CTE,
    _CELLS_CTE,
    """
    users AS (SELECT count(*) AS n, sum(list_dot_product(features, features)) AS size FROM x),
    items AS (SELECT count(*) AS n, sum(list_dot_product(features, features)) AS size FROM y),
    errors AS (
        SELECT count(rating) AS n_rated, sum(pow(coalesce(rating, 0) - score, 2)) AS total,
               sqrt(avg(pow(rating - score, 2))) AS rated_rmse
        FROM cells)""",
    """
    SELECT users.n AS n_users, items.n AS n_movies, n_rated,
           sqrt(total / (users.n * items.n)) AS rmse, rated_rmse,
           coalesce(total + 0.001 * (items.n * users.size + users.n * items.size), 0) AS objective
    FROM users, items, errors""",
)

BEST_MOVIE_LINES = sql.with_ctes(
    sql.latest_ratings_cte(),
    sql.VALID_VECTORS_CTE,
    _CELLS_CTE,
    """
    best AS (
        SELECT user_id, unnest(arg_min(
            {'movie_id': movie_id, 'score': score},
            (-round(score - if(rating >= 0.5, 5, 0), 9), movie_id)))
        FROM cells GROUP BY 1)""",
    """
    SELECT *, printf('The movie predicted for user_id %d: for movie_id %d: Predicted rating is %s ',
                     user_id, movie_id, replace(printf('%.6f', score), '-0.000000', '0.000000')
           ) AS line
    FROM best""",
)
