"""Common table expressions (CTEs) shared by the DuckDB queries.

These are naive implementations, including all-pairs joins, and are only suitable for small data.
"""


def with_ctes(*parts: str) -> str:
    """Build a ``WITH`` statement from CTE definitions followed by the main query."""
    return "WITH RECURSIVE" + ",".join(parts[:-1]) + "\n" + parts[-1]


def latest_ratings_cte(source_table: str = "ratings", cte_name: str = "latest") -> str:
    """Build a CTE that selects the latest valid rating per user and movie."""
    return f"""
    {cte_name} AS (
        SELECT user_id, movie_id, rating, rated_at FROM {source_table} WHERE {IS_VALID_RATING}
        QUALIFY row_number() OVER (
            PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1)"""


def split(ratings: str = "latest") -> str:
    """Build the ``train`` and ``held_out`` CTEs using a hash-based 70/30 split."""
    return f"""
    train AS (SELECT * FROM {ratings} WHERE {PAIR_HASH} % 10 < 7),
    held_out AS (SELECT * FROM {ratings} WHERE {PAIR_HASH} % 10 >= 7)"""


def similarities(ratings: str, cte_name: str = "pairs", min_overlap: int = 10) -> str:
    """Build CTEs for the cosine similarity of every eligible user pair, in both directions."""
    return f"""
    {cte_name}_ratings AS (
        SELECT * FROM {ratings} QUALIFY count(*) OVER (PARTITION BY user_id) >= {min_overlap}),
    {cte_name} AS (
        SELECT a.user_id, b.user_id AS neighbour_id, count(*) AS n_shared, {COSINE} AS similarity
        FROM {cte_name}_ratings a
        JOIN {cte_name}_ratings b ON a.movie_id = b.movie_id AND a.user_id <> b.user_id
        GROUP BY 1, 2 HAVING count(*) >= {min_overlap})"""


def model(ratings: str, k: int | str = 200, min_overlap: int = 10) -> str:
    """Build the ``pairs``, ``neighbours``, ``means``, ``votes`` and ``scores`` CTEs."""
    return f"""{similarities(ratings, min_overlap=min_overlap)},
    neighbours AS (
        SELECT *, row_number() OVER (
            PARTITION BY user_id ORDER BY round(similarity, 9) DESC, neighbour_id)::INT AS rank
        FROM pairs QUALIFY rank <= {k}),
    means AS (
        SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating
        FROM {ratings} GROUP BY 1),
    votes AS NOT MATERIALIZED (
        SELECT n.*, r.movie_id, r.rating, r.rating - m.mean_rating AS deviation
        FROM neighbours n
        JOIN {ratings} r ON r.user_id = n.neighbour_id
        JOIN means m ON m.user_id = n.neighbour_id),
    scores AS (
        SELECT user_id, movie_id, sum(similarity * rating) / sum(similarity) AS score,
               sum(similarity) AS weight, count(*)::INT AS support
        FROM votes GROUP BY 1, 2 HAVING sum(similarity) <> 0)"""


def predictions_cte(
    requests: str, counts: str = "true", weight: str = "v.similarity"
) -> str:
    """Build the ``predictions`` CTE for the rows of ``requests``, which must be distinct.

    ``counts`` is a SQL predicate that selects which neighbour ratings to include.
    """
    return f"""
    predictions AS (
        SELECT a.*, count(v.rating)::INT AS n_raters, coalesce(sum(abs({weight})), 0) AS weight,
               coalesce(max(m.mean_rating), 0) + coalesce(
                   sum({weight} * v.deviation) / nullif(sum(abs({weight})), 0), 0) AS prediction
        FROM {requests} a
        LEFT JOIN means m ON m.user_id = a.user_id
        LEFT JOIN votes v ON v.user_id = a.user_id AND v.movie_id = a.movie_id AND {counts}
        GROUP BY ALL)"""


def lists(scores: str = "scores") -> str:
    """Build the ``lists`` CTE, which holds the top five rows per user by score."""
    return f"""
    lists AS (
        SELECT *, row_number() OVER (
            PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id)::INT AS rank
        FROM {scores} QUALIFY rank <= 5)"""


def utc_date(timestamp: str) -> str:
    """Build a SQL expression that converts a timestamp to its UTC date."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


HAS_IDS = "user_id IS NOT NULL AND movie_id IS NOT NULL"
IS_VALID_RATING = f"{HAS_IDS} AND isfinite(rating)"
PAIR_HASH = "('0x' || md5('42:' || user_id || ':' || movie_id)[:8])::BIGINT"
COSINE = """coalesce(sum(a.rating * b.rating)
    / nullif(sqrt(sum(a.rating * a.rating)) * sqrt(sum(b.rating * b.rating)), 0), 0)"""
RMSE = "sqrt(avg(pow(prediction - rating, 2))) AS rmse"
ERROR_METRICS = (
    f"count(prediction - rating) AS n, {RMSE}, avg(abs(prediction - rating)) AS mae"
)

_INTEGER_PATTERN = r"[[:space:]]*[+-]?[0-9]+[[:space:]]*"
_DECIMAL_PATTERN = (
    r"[[:space:]]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[[:space:]]*"
)

TITLES_CTE = """
    titles AS (
        SELECT movie_id, title FROM movies
        QUALIFY entry_no = max(entry_no) OVER (PARTITION BY movie_id))"""

CHANGED_RATINGS_CTE = f"""
    decided AS (
        SELECT * FROM rating_changes WHERE {HAS_IDS} AND (is_delete OR isfinite(rating))
        QUALIFY row_number() OVER (
            PARTITION BY user_id, movie_id ORDER BY changed_at DESC, change_id DESC) = 1),
    changed AS (
        SELECT * FROM latest ANTI JOIN decided USING (user_id, movie_id)
        UNION ALL SELECT user_id, movie_id, rating, changed_at FROM decided WHERE NOT is_delete)"""

VALID_VECTORS_CTE = """
    x AS (
        SELECT * FROM user_vectors
        WHERE len(features) = 15 AND len([f FOR f IN features IF isfinite(f)]) = 15),
    y AS (
        SELECT * FROM movie_vectors
        WHERE len(features) = 15 AND len([f FOR f IN features IF isfinite(f)]) = 15)"""

FILE_RATINGS_CTE = f"""
    rating_fields AS (
        SELECT line_no, try_cast(split_part(line, ',', 1) AS BIGINT) AS user_id,
               try_cast(split_part(line, ',', 2) AS BIGINT) AS movie_id,
               try_cast(split_part(line, ',', 3) AS DOUBLE) AS rating
        FROM rating_lines WHERE regexp_matches(line, '^{_INTEGER_PATTERN},{_INTEGER_PATTERN},{_DECIMAL_PATTERN}(,|$)')),
    good_ratings AS (SELECT * FROM rating_fields WHERE {IS_VALID_RATING}),
    file_ratings AS (
        SELECT user_id, movie_id, arg_min(rating, line_no) AS rating
        FROM good_ratings GROUP BY 1, 2)"""

FILE_TITLES_CTE = f"""
    movie_fields AS (
        SELECT line_no, regexp_extract(
            line, '^({_INTEGER_PATTERN}),(?:"((?:[^"]|"")*)"|([^",][^,]*)?)(?:,|$)',
            ['id', 'quoted', 'plain']) AS f
        FROM movie_lines),
    good_movies AS (
        SELECT line_no, try_cast(f.id AS BIGINT) AS movie_id,
               nullif(concat(replace(f.quoted, '""', '"'), f.plain), '') AS title
        FROM movie_fields WHERE movie_id IS NOT NULL),
    titles AS (
        SELECT movie_id, title FROM good_movies
        QUALIFY line_no = max(line_no) OVER (PARTITION BY movie_id))"""

MATRIX_ROWS_CTE = f"""
    matrix_fields AS (
        SELECT line_offset, row_number() OVER (ORDER BY line_offset) AS user_id,
               string_split(line, ',') AS fields
        FROM matrix_lines),
    numeric_rows AS (
        SELECT line_offset, user_id, [
            try_cast(f AS DOUBLE) FOR f IN fields
            IF regexp_full_match(f, '{_DECIMAL_PATTERN}') AND isfinite(try_cast(f AS DOUBLE))] AS cells
        FROM matrix_fields WHERE len(cells) = len(fields)),
    matrix_rows AS (
        SELECT * FROM numeric_rows WHERE len(cells) = (
            SELECT len(cells) FROM numeric_rows
            GROUP BY 1 ORDER BY count(*) DESC, 1 DESC LIMIT 1))"""
