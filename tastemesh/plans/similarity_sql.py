"""DuckDB SQL equivalents of the ``similarity`` queries."""

from tastemesh.plans import inputs_sql as sql

_MODEL_CTES = (sql.latest_ratings_cte(), sql.model("latest"))

CO_RATINGS = sql.with_ctes(
    *_MODEL_CTES,
    """
    SELECT a.user_id AS user_a, b.user_id AS user_b, a.movie_id,
           a.rating AS rating_a, b.rating AS rating_b
    FROM pairs
    JOIN latest a ON a.user_id = pairs.user_id
    JOIN latest b ON b.user_id = pairs.neighbour_id AND b.movie_id = a.movie_id
    WHERE pairs.user_id < pairs.neighbour_id""",
)

USER_SIMILARITIES = sql.with_ctes(
    *_MODEL_CTES,
    """
    SELECT user_id AS user_a, neighbour_id AS user_b, similarity, n_shared
    FROM pairs WHERE user_id < neighbour_id""",
)

PAIR_OVERLAP_HISTOGRAM = sql.with_ctes(
    *_MODEL_CTES,
    """
    SELECT n_shared, count(*) // 2 AS n_pairs FROM pairs GROUP BY 1
    UNION ALL
    SELECT 0, (count(*) * (count(*) - 1) - (SELECT count(*) FROM pairs)) // 2 FROM means""",
)

SIMILARITY_TO_CHOSEN_USER = sql.with_ctes(
    sql.latest_ratings_cte(),
    f"""
    shared AS (
        SELECT b.user_id, {sql.COSINE} AS similarity, count(*) AS n_shared
        FROM latest a JOIN latest b USING (movie_id) WHERE a.user_id = 3 GROUP BY 1)""",
    """
    SELECT DISTINCT user_id AS other_id, coalesce(similarity, 0) AS similarity,
           coalesce(n_shared, 0) AS n_shared
    FROM latest LEFT JOIN shared USING (user_id)
    WHERE user_id <> 3 AND EXISTS (FROM latest WHERE user_id = 3)""",
)

USER_NEIGHBOURS = sql.with_ctes(
    *_MODEL_CTES,
    "SELECT user_id, rank, neighbour_id, similarity, n_shared FROM neighbours",
)

MOVIE_NEIGHBOURS = sql.with_ctes(
    sql.latest_ratings_cte(),
    " swapped AS (SELECT movie_id AS user_id, user_id AS movie_id, rating FROM latest)",
    sql.model("swapped"),
    sql.TITLES_CTE,
    """
    SELECT user_id AS movie_id, rank, neighbour_id AS similar_movie_id, similarity, n_shared, title
    FROM neighbours LEFT JOIN titles ON titles.movie_id = neighbour_id""",
)

NEIGHBOUR_DEGREES = sql.with_ctes(
    *_MODEL_CTES,
    """
    SELECT user_id,
           (SELECT count(*) FROM pairs WHERE user_id = m.user_id) AS n_eligible,
           (SELECT count(*) FROM neighbours WHERE user_id = m.user_id) AS n_neighbours,
           (SELECT count(*) FROM neighbours WHERE neighbour_id = m.user_id) AS n_chosen_by,
           (SELECT count(*) FROM neighbours a JOIN neighbours b
                ON a.neighbour_id = b.user_id AND b.neighbour_id = a.user_id
            WHERE a.user_id = m.user_id) AS n_mutual
    FROM means m""",
)

TASTE_GROUPS = sql.with_ctes(
    sql.latest_ratings_cte(),
    sql.model("latest", k=10),
    """
    links AS (
        SELECT user_id, neighbour_id FROM neighbours
        INTERSECT SELECT neighbour_id, user_id FROM neighbours),
    reached(user_id, origin) AS (
        SELECT user_id, user_id FROM means
        UNION SELECT neighbour_id, origin FROM reached JOIN links USING (user_id)
              WHERE origin < neighbour_id)""",
    """
    SELECT user_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
    FROM reached GROUP BY 1""",
)

MODEL_SUMMARY = sql.with_ctes(
    *_MODEL_CTES,
    """
    SELECT user_id, n_ratings, mean_rating, count(rank)::INT AS n_neighbours,
           arg_min(neighbour_id, rank) AS best_neighbour_id,
           arg_min(similarity, rank) AS best_similarity,
           arg_max(similarity, rank) AS weakest_similarity
    FROM means LEFT JOIN neighbours USING (user_id) GROUP BY ALL""",
)

REFRESHED_SIMILARITIES = sql.with_ctes(
    sql.latest_ratings_cte(),
    sql.CHANGED_RATINGS_CTE,
    sql.similarities("latest", "earlier"),
    sql.similarities("changed", "later"),
    """
    SELECT user_id AS user_a, neighbour_id AS user_b, later.similarity, later.n_shared,
           earlier.similarity AS previous_similarity
    FROM later LEFT JOIN earlier USING (user_id, neighbour_id) WHERE user_id < neighbour_id""",
)

REFRESHED_NEIGHBOURS = sql.with_ctes(
    sql.latest_ratings_cte(),
    sql.CHANGED_RATINGS_CTE,
    f" earlier AS ({USER_NEIGHBOURS})",
    sql.model("changed"),
    """
    SELECT n.user_id, n.rank, n.neighbour_id, n.similarity, n.n_shared,
           means.mean_rating AS neighbour_mean, earlier.rank AS previous_rank
    FROM neighbours n LEFT JOIN earlier USING (user_id, neighbour_id)
    JOIN means ON means.user_id = n.neighbour_id""",
)
