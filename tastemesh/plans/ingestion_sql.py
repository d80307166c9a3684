"""DuckDB SQL equivalents of the ``ingestion`` queries."""

from tastemesh.plans import inputs_sql as sql

TYPED_RATINGS = sql.with_ctes(
    sql.FILE_RATINGS_CTE, "SELECT * EXCLUDE (line_no) FROM good_ratings"
)

WHOLE_TITLES = sql.with_ctes(sql.FILE_TITLES_CTE, "SELECT * FROM titles")

SPARSE_MATRIX = sql.with_ctes(
    sql.MATRIX_ROWS_CTE,
    """
    SELECT *, rating >= 0.5 AS rated
    FROM (SELECT user_id, generate_subscripts(cells, 1) AS movie_id, unnest(cells) AS rating
          FROM matrix_rows)
    WHERE rating <> 0""",
)

REJECTED_LINES = sql.with_ctes(
    sql.FILE_RATINGS_CTE,
    sql.FILE_TITLES_CTE,
    sql.MATRIX_ROWS_CTE,
    """
    rejected AS (
        SELECT 'rating_lines' AS source, line_no AS line_key, line,
               if(line = (SELECT line FROM rating_lines ORDER BY line_no LIMIT 1),
                  'header', 'malformed') AS reason
        FROM rating_lines ANTI JOIN good_ratings USING (line_no)
        UNION ALL
        SELECT 'movie_lines', line_no, line,
               if(line = (SELECT line FROM movie_lines ORDER BY line_no LIMIT 1),
                  'header', 'malformed')
        FROM movie_lines ANTI JOIN good_movies USING (line_no)
        UNION ALL
        SELECT 'matrix_lines', line_offset, line,
               if(line_offset IN (SELECT line_offset FROM numeric_rows), 'ragged', 'malformed')
        FROM matrix_lines ANTI JOIN matrix_rows USING (line_offset))""",
    """
    SELECT source, line_key,
           if(regexp_full_match(coalesce(line, ''), '[[:space:]]*'), 'blank', reason) AS reason,
           line
    FROM rejected""",
)

DENSE_PANEL_MATRIX = sql.with_ctes(
    sql.latest_ratings_cte("panel_ratings"),
    """
    SELECT row_number() OVER (ORDER BY user_id) AS row_no, user_id,
           list(coalesce(rating, 0) ORDER BY movie_id) AS cells
    FROM (SELECT DISTINCT user_id FROM latest) CROSS JOIN (SELECT DISTINCT movie_id FROM latest)
    LEFT JOIN latest USING (user_id, movie_id)
    GROUP BY user_id""",
)

MERGED_RATINGS = sql.with_ctes(
    sql.latest_ratings_cte(), sql.CHANGED_RATINGS_CTE, "FROM changed"
)
