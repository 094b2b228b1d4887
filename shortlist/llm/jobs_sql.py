"""DuckDB SQL equivalents of the ``benchmark_contamination`` and ``archive_pages`` job outputs."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
),
split AS MATERIALIZED (
    SELECT row_number() OVER () AS line, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
),
sizes AS (SELECT DISTINCT least(len(words), 10) AS size FROM split WHERE is_item AND words <> []),
ahead AS (
    SELECT line, is_item, id, total, first,
           list(word) OVER (
               PARTITION BY line ORDER BY first ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM (
        SELECT line, is_item, id, len(words) AS total, unnest(words) AS word,
               unnest(range(len(words))) AS first
        FROM split
    )
),
runs AS MATERIALIZED (
    SELECT line, is_item, id, size, first, words[:size] AS run
    FROM ahead JOIN sizes ON size <= len(words) AND (NOT is_item OR size = least(total, 10))
),
hits AS (
    SELECT own.line, item.id::VARCHAR AS item,
           unnest(range(own.first, own.first + own.size)) AS word
    FROM runs own JOIN runs item USING (run) WHERE item.is_item AND NOT own.is_item
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM split LEFT JOIN hits USING (line) WHERE NOT is_item GROUP BY line, id
"""

ARCHIVE_PAGES = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS html FROM pages),
ranked AS (
    SELECT page_id, strlen(html) AS payload_bytes, unhex(sha1(html))::BIT::VARCHAR AS bits,
           row_number() OVER equal > 1 AS revisits, first(page_id) OVER equal AS original
    FROM payloads WINDOW equal AS (PARTITION BY html ORDER BY page_id DESC NULLS LAST)
)
SELECT page_id, payload_bytes,
       array_to_string(['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[n:n + 4])::INT + 1]
                        FOR n IN range(1, 160, 5)], '') AS payload_digest,
       if(revisits, 'revisit', 'response') AS record_type, if(revisits, original, NULL) AS refers_to
FROM ranked
"""
