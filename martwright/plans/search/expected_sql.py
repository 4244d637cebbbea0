"""DuckDB SQL for the search queries' expected results. Each constant is named after its query."""

_ARTICLE_TEXTS_SQL = "(SELECT *, concat(title, ' ', subtitle) AS text FROM articles)"
_IS_VALID_EMBEDDING = (
    "len(embedding) = 384 AND len([v FOR v IN embedding IF isfinite(v)]) = 384"
)
_IS_LATEST_RECORD = "record_id = max(record_id) OVER (PARTITION BY article_id)"
_INDEX_SQL = f"(FROM {_ARTICLE_TEXTS_SQL} WHERE {_IS_VALID_EMBEDDING} QUALIFY {_IS_LATEST_RECORD})"

# Brute-force scores of every indexed article against every valid query.
SCORES_CTE = f"""
    scores AS (
        SELECT asked.query_id, article_id, record_id, text,
               list_dot_product(embedding::DOUBLE[], asked.embedding::DOUBLE[]) AS score
        FROM (SELECT *, unnest((SELECT list(q) FROM search_queries q WHERE {_IS_VALID_EMBEDDING})) AS asked
              FROM {_INDEX_SQL}))"""

PREPARE_ARTICLES = f"""
    SELECT record_id, (row_number() OVER (ORDER BY record_id) - 1)::VARCHAR AS id, text,
           substr(text, 1, 50) || '...' AS preview
    FROM {_ARTICLE_TEXTS_SQL}"""

ARTICLE_IDS = f"SELECT record_id, id FROM ({PREPARE_ARTICLES})"

ARTICLE_PREVIEWS = f"SELECT record_id, preview FROM ({PREPARE_ARTICLES})"

EMBED_TEXT_HASHED = rf"""
    WITH hashed AS (
        SELECT record_id,
               [md5(word) FOR word IN regexp_extract_all(lower(text), '[\pL\p{{Nd}}]+')] AS hashes
        FROM {_ARTICLE_TEXTS_SQL}),
    sums AS (
        SELECT record_id, ('0x' || hash[:8])::BIGINT % 384 AS place,
               sum(if(hash[9] < '8', 1, -1))::DOUBLE AS total
        FROM (SELECT record_id, unnest(hashes) AS hash FROM hashed) GROUP BY ALL),
    scaled AS (
        SELECT *, total / sqrt(sum(total * total) OVER (PARTITION BY record_id)) AS value
        FROM sums WHERE total <> 0)
    SELECT record_id, n_words, list(coalesce(value, 0)::FLOAT ORDER BY place) AS vector
    FROM (SELECT record_id, len(hashes) AS n_words, unnest(range(384)) AS place FROM hashed)
    LEFT JOIN scaled USING (record_id, place) GROUP BY record_id, n_words"""

VECTOR_UPSERT = f"""
    SELECT article_id::VARCHAR AS id, record_id, embedding AS vector, text AS title FROM {_INDEX_SQL}"""

REBUILT_INDEX_IDS = f"""
    SELECT article_id::VARCHAR AS id, record_id FROM (FROM articles QUALIFY {_IS_LATEST_RECORD})
    WHERE {_IS_VALID_EMBEDDING}"""

VECTOR_TOP_K = f"""
    WITH {SCORES_CTE}
    SELECT query_id,
           row_number() OVER (PARTITION BY query_id ORDER BY score DESC, article_id)::INT AS rank,
           article_id, score, text AS title
    FROM scores QUALIFY rank <= 5"""
