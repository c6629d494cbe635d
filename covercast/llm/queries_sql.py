"""DuckDB equivalents of the queries that can be expressed in SQL. They read from a ``documents`` view."""

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_LINES_SQL = """
SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents)
"""

LINE_DEDUP = f"""
WITH keyed AS (
    SELECT *, translate(regexp_replace(line, '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM ({_LINES_SQL})
), shared AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20 GROUP BY key HAVING count(DISTINCT doc_id) >= 3
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (keeper <> doc_id) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (coalesce(keeper, doc_id) = doc_id), ''))
           AS kept_sha256
FROM keyed LEFT JOIN shared USING (key)
GROUP BY doc_id
"""

QUALITY_RULES = f"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^{_WHITESPACE_CHARS}]+') AS words FROM documents
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER onwards || ' ' || lead(word, 2) OVER onwards AS three
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW onwards AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS repeated
    FROM (
        SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered
        FROM (FROM windows QUALIFY count(three) OVER (PARTITION BY doc_id, three) > 1)
    )
    GROUP BY doc_id
), lines AS (
    SELECT doc_id, sum(copies - 1) AS duplicates, sum((copies - 1) * strlen(line)) / sum(copies * strlen(line)) AS share
    FROM (SELECT doc_id, line, count(*) AS copies FROM ({_LINES_SQL}) GROUP BY ALL)
    WHERE regexp_matches(line, '[^{_WHITESPACE_CHARS}]')
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[{_WHITESPACE_CHARS}]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, coalesce(duplicates, 0)::BIGINT AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT (base_failed OR 10 * n_symbols > n_words OR word_chars NOT BETWEEN 3 * n_words AND 12 * n_words
            OR coalesce(share, 0) > 0.3 OR len(regexp_extract_all(body, '[0-9]')) > 2 * n_words
            OR 20 * len(regexp_extract_all(body, chr(65533))) > n_words
            OR regexp_matches(body, '[Ll]orem ipsum dolor')) AS kept
FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN lines USING (doc_id)
"""
