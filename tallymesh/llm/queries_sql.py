"""Brute-force DuckDB SQL reference implementations of selected corpus queries."""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS html FROM pages),
ranked AS (
    SELECT *, sha1(html) AS sha1, max(page_id) OVER (PARTITION BY html) AS original,
           row_number() OVER (PARTITION BY html ORDER BY page_id DESC NULLS LAST) > 1 AS is_revisit
    FROM payloads
)
SELECT page_id, strlen(html) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + (
               (('0x' || substr(sha1, 1 + 10 * (i // 8), 10))::BIGINT >> (35 - 5 * (i % 8))) & 31
           )] FOR i IN range(32)
       ], '') AS payload_digest,
       if(is_revisit, 'revisit', 'response') AS record_type,
       if(is_revisit, original, NULL) AS refers_to
FROM ranked
"""

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT *, row_number() OVER () AS text_number, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT true AS is_doc, doc_id, text FROM documents
          UNION ALL BY NAME
          SELECT false AS is_doc, item_id::VARCHAR AS item_id, text FROM benchmark)
),
sizes AS (
    SELECT DISTINCT least(len(words), 13) AS size FROM texts WHERE NOT is_doc AND words <> []
),
windows AS (
    SELECT is_doc, text_number, item_id, size, unnest(range(len(words) - size + 1)) AS start,
           unnest([array_to_string(words[i + 1:i + size], ' ')
                   FOR i IN range(len(words) - size + 1)]) AS passage
    FROM texts JOIN sizes ON is_doc OR size = least(len(words), 13)
),
hits AS (
    SELECT text_number, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (SELECT d.text_number, b.item_id, unnest(range(d.start, d.start + d.size)) AS word
          FROM windows d JOIN windows b USING (passage) WHERE d.is_doc AND NOT b.is_doc)
    GROUP BY text_number
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (text_number) WHERE is_doc
"""

REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, row_number() OVER () AS text_number,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
places AS (
    SELECT doc_id, text_number, unnest(words) AS word, unnest(range(len(words))) AS start,
           unnest([array_to_string(words[i + 1:i + 20], ' ')
                   FOR i IN range(len(words) - 19)]) AS passage
    FROM texts
),
judged AS (
    SELECT *, passage IS NOT NULL AND doc_id IS NOT NULL
           AND rank() OVER (PARTITION BY passage ORDER BY doc_id NULLS LAST, start) > 1 AS repeats
    FROM places
),
covered AS (
    SELECT *,
           bool_or(repeats) OVER (PARTITION BY text_number ORDER BY start ROWS 19 PRECEDING) AS cut
    FROM judged
),
kept AS (
    SELECT text_number, count(*) FILTER (cut) AS n_removed,
           string_agg(word, ' ' ORDER BY start) FILTER (NOT cut) AS text
    FROM covered GROUP BY text_number
)
SELECT doc_id, len(words) AS n_words, coalesce(n_removed, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (text_number)
"""

COMMON_LINES_SQL = r"""
WITH texts AS (
    SELECT doc_id, row_number() OVER () AS text_number, md5(coalesce(text, '')) AS version,
           string_split(coalesce(text, ''), chr(10)) AS lines
    FROM documents
),
lines AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT doc_id, text_number, version, unnest(lines) AS line,
                 unnest(range(len(lines))) AS place FROM texts)
),
keys AS (
    SELECT key, key <> '' AND count(DISTINCT (doc_id, version)) >= 10 AS cut FROM lines GROUP BY key
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (cut) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT cut), ''))
           AS kept_sha256
FROM lines JOIN keys USING (key) GROUP BY doc_id, text_number
"""

BEST_MATCHING_DOCUMENTS_SQL = r"""
WITH terms AS (
    SELECT * EXCLUDE (text), unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS term
    FROM (SELECT row_number() OVER () AS text_number, doc_id, text
          FROM documents WHERE doc_id IS NOT NULL
          UNION ALL BY NAME
          SELECT item_id, text FROM benchmark)
),
counts AS (
    SELECT text_number, doc_id, term, count(*) AS tf,
           sum(count(*)) OVER (PARTITION BY text_number) AS length,
           count(*) OVER (PARTITION BY term) AS df,
           count(DISTINCT text_number) OVER () AS n_documents, sum(count(*)) OVER () AS n_terms
    FROM terms WHERE text_number IS NOT NULL GROUP BY text_number, doc_id, term
),
scores AS (
    SELECT item_id, doc_id, sum(
        floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 8 * (10 + 90 * length * n_documents // n_terms)))
    )::BIGINT AS score
    FROM (SELECT DISTINCT item_id, term FROM terms WHERE text_number IS NULL)
    JOIN counts USING (term) GROUP BY item_id, text_number, doc_id
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""
