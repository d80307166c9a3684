"""DuckDB SQL equivalents of the ``profiling`` queries."""

from tastemesh.plans import inputs_sql as sql

DATASET_COUNTS = f"""
    SELECT (SELECT count(*) FROM ratings) AS n_rating_rows, count(*) AS n_ratings,
           count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_rated_movies,
           (SELECT count(*) FROM movies) AS n_movie_rows,
           (SELECT count(DISTINCT movie_id) FROM movies) AS n_movies,
           n_ratings / nullif(n_users * n_rated_movies, 0) AS density
    FROM (SELECT DISTINCT user_id, movie_id FROM ratings WHERE {sql.IS_VALID_RATING})"""

QUALITY_CHECKS = f"""
    WITH on_ratings AS (
        SELECT count(*) AS total,
               count(*) - count(user_id) AS null_user,
               count(*) - count(movie_id) AS null_movie,
               count(*) - count(rated_at) AS null_time,
               count(*) FILTER (isfinite(rating) IS NOT TRUE) AS unusable_rating,
               count(*) FILTER (isfinite(rating) AND (rating < 0.5 OR rating > 5)) AS off_scale,
               count(movie_id) FILTER (movie_id NOT IN (SELECT movie_id FROM movies))
                   AS unknown_movie,
               count(*) FILTER ({sql.HAS_IDS})
                   - count(DISTINCT (user_id, movie_id)) FILTER ({sql.HAS_IDS}) AS repeated_pair
        FROM ratings),
    on_movies AS (
        SELECT count(*) AS total, count(*) - count(DISTINCT movie_id) AS repeated_movie,
               count(*) FILTER (replace(coalesce(title, ''), ' ', '') = '') AS missing_title
        FROM movies)
    SELECT check_name, n_rows, n_rows / nullif(total, 0) AS share
    FROM (FROM on_ratings UNION ALL BY NAME FROM on_movies)
    UNPIVOT (n_rows FOR check_name IN (COLUMNS(* EXCLUDE (total))))"""

DUPLICATE_PAIRS = sql.with_ctes(
    sql.latest_ratings_cte(),
    f"""
    SELECT repeated.*, latest.rating AS kept_rating
    FROM (SELECT user_id, movie_id, count(*) AS n_rows, count(DISTINCT rating) AS n_values,
                 min(rating) AS min_rating, max(rating) AS max_rating
          FROM ratings WHERE {sql.IS_VALID_RATING} GROUP BY 1, 2 HAVING count(*) > 1) repeated
    JOIN latest USING (user_id, movie_id)""",
)

MOVIE_RATING_STATS = sql.with_ctes(
    sql.latest_ratings_cte(),
    sql.TITLES_CTE,
    """
    SELECT movie_id, title, titles.movie_id IS NOT NULL AS in_catalogue, count(rating) AS n_raters,
           avg(rating) AS mean_rating, count(rating) * (count(rating) - 1) // 2 AS rater_pairs
    FROM titles FULL JOIN latest USING (movie_id) GROUP BY ALL""",
)

SPLIT_RATINGS = sql.with_ctes(
    sql.latest_ratings_cte(),
    sql.split(),
    """
    SELECT user_id, movie_id, rating, 'train' AS split_name FROM train
    UNION ALL SELECT user_id, movie_id, rating, 'validation' FROM held_out""",
)

USER_MEANS = sql.with_ctes(
    sql.latest_ratings_cte(),
    "SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating FROM latest GROUP BY 1",
)

USER_HISTORIES = sql.with_ctes(
    sql.latest_ratings_cte(),
    """
    SELECT user_id, list(movie_id ORDER BY movie_id) AS movie_ids,
           list(rating ORDER BY movie_id) AS rating_values
    FROM latest GROUP BY 1""",
)
