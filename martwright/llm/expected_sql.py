"""DuckDB reference queries for the text query results that can be expressed in SQL."""

_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"

DEDUPLICATED_PASSAGES = f"""
WITH split AS (SELECT doc_id, {_WORDS_SQL.format("text")} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 35 THEN string_agg(word, ' ') OVER ahead END AS run
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
marked AS (SELECT *, count(run) OVER (PARTITION BY run) > 1 AS repeated FROM windows),
covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS gone
    FROM marked
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM split LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

# The quality filter's output columns that do not depend on the line-level rules.
TEXT_MEASURES = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text, {_WORDS_SQL.format("text")} AS words,
        [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT *, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS run
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
),
marked AS (SELECT *, count(run) OVER (PARTITION BY doc_id, run) > 1 AS repeated FROM windows),
covered AS (
    SELECT doc_id FROM marked
    QUALIFY bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING)
),
repeats AS (SELECT doc_id, count(*) AS n FROM covered GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""
