"""Brute-force DuckDB SQL versions of the corpus queries, suitable for small tables only."""

REPEATED_WORDS = r"""
    WITH texts AS (
        SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    words AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
    windows AS (
        SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage FROM words
        WINDOW ahead AS (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
        QUALIFY count(*) OVER ahead = 20),
    removed AS (
        SELECT DISTINCT doc_id, unnest(range(place, place + 20)) AS place
        FROM (
            FROM windows
            QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1)),
    kept AS (
        SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
        FROM words ANTI JOIN removed USING (doc_id, place) GROUP BY 1)
    SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
           sha256(coalesce(text, '')) AS kept_sha256
    FROM texts LEFT JOIN kept USING (doc_id)"""

HIGHEST_INNER_PRODUCTS = """
    WITH vectors AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
    scores AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
        FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0)
    SELECT query_id,
           row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
           vec_id, score
    FROM scores QUALIFY rank <= 5"""

BEST_MATCHES = r"""
    WITH texts AS (
        SELECT false AS asked, doc_id AS id, text FROM documents
        UNION ALL SELECT DISTINCT true, item_id, text FROM benchmark),
    terms AS (
        SELECT asked, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
        FROM texts),
    counts AS (SELECT id AS doc_id, term, count(*) AS tf FROM terms WHERE NOT asked GROUP BY ALL),
    corpus AS (SELECT count(DISTINCT doc_id) AS n_documents, sum(tf) AS n_terms FROM counts),
    postings AS (
        SELECT doc_id, term, tf,
               25 + 75 * sum(tf) OVER (PARTITION BY doc_id) * n_documents // n_terms AS m,
               floor(1000 * ln(
                   (2 * n_documents + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)
               ))::BIGINT AS w
        FROM counts, corpus),
    scores AS (
        SELECT id AS item_id, doc_id,
               sum(w * (1000000000 * tf // (1000 * tf + 8 * m)))::BIGINT AS score
        FROM terms JOIN postings USING (term) WHERE asked GROUP BY ALL)
    SELECT item_id,
           row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
           doc_id, score
    FROM scores WHERE score > 0 QUALIFY rank <= 10"""
