"""Reference queries in DuckDB SQL for validating results against an independent engine."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

BENCHMARK_CONTAMINATION = rf"""
WITH texts AS (
    SELECT *, row_number() OVER () AS row_no,
        regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT doc_id AS id, text, false AS is_item FROM documents
        UNION ALL SELECT item_id, text, true FROM benchmark)
), windows AS (
    SELECT DISTINCT id AS item_id, size, array_to_string(words[start:start + size - 1], ' ') AS run
    FROM (
        SELECT id, words, least(len(words), 13) AS size,
            unnest(range(1, len(words) - least(len(words), 13) + 2)) AS start
        FROM texts WHERE is_item AND len(words) > 0)
), runs AS (
    SELECT row_no, start, string_agg(word, ' ') OVER (
        PARTITION BY row_no, size ORDER BY start ROWS BETWEEN CURRENT ROW AND size - 1 FOLLOWING
    ) AS run
    FROM (
        SELECT row_no, size, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS start
        FROM texts, (SELECT DISTINCT size FROM windows) WHERE NOT is_item)
), hits AS (
    SELECT row_no, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (
        SELECT row_no, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS place
        FROM runs JOIN windows USING (run))
    GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (row_no)
WHERE NOT is_item
"""
