"""DuckDB SQL equivalents of selected queries in ``freshtable.llm.queries``."""

_WHITESPACE_CHARS = r"\x20\x09-\x0D"

EXACT_DEDUP_SQL = f"""
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM (
    SELECT *, count(*) OVER (PARTITION BY content) AS group_size,
           first(doc_id) OVER (PARTITION BY content ORDER BY length(whole) DESC, doc_id) AS keep_id
    FROM (
        SELECT doc_id, coalesce(text, '') AS whole,
               regexp_replace(whole, '[{_WHITESPACE_CHARS}]', '', 'g') AS content
        FROM documents
    )
)
"""

_LOWERCASE_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

LINE_DEDUP_SQL = f"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS text, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, regexp_replace({_LOWERCASE_TEXT_SQL}, '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g') AS key
    FROM lines
), judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(text, chr(10) ORDER BY number) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""

JACCARD_COMPONENTS_SQL = f"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^{_WHITESPACE_CHARS}]+') AS w FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
           unnest(list_zip(w, w[2:], w[3:], w[4:], w[5:])[:greatest(len(w) - 4, 1)]) AS shingle
    FROM words
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingles.doc_id) AS n FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT a, b
    FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
        FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
    ) JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 75 * (x.n + y.n - common)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id
FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""
