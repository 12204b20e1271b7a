"""Brute-force DuckDB equivalents of the corpus queries that can be fully expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_ALPHANUMERIC_WORDS} AS words FROM benchmark),
windows AS (
    SELECT item_id, least(len(words), 13) AS width,
        unnest([words[i:i + 12] FOR i IN range(1, greatest(len(words) - 12, 1) + 1)]) AS passage
    FROM items WHERE len(words) > 0
),
placed AS (SELECT doc_id, unnest(range(len(words))) AS start, unnest(words) AS word FROM docs),
onward AS (
    SELECT doc_id, start, list(word) OVER (
        PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) AS words
    FROM placed
),
passages AS (
    SELECT doc_id, start, width, words[1:width] AS passage
    FROM onward, (SELECT DISTINCT width FROM windows)
),
hit_words AS (
    SELECT doc_id, item_id, unnest(range(start, start + width)) AS place
    FROM passages JOIN windows USING (width, passage)
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS listed
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

NEAR_COPY_GROUPS = rf"""
WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents
),
placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(range(len(words))) AS start, unnest(words) AS word
    FROM docs
),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING
    ) AS shingle
    FROM placed QUALIFY start <= greatest(n_words - 4, 0)
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS n_shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
),
links AS (
    SELECT shared.doc_id, other
    FROM shared JOIN sizes a ON a.doc_id = shared.doc_id JOIN sizes b ON b.doc_id = other
    WHERE 100 * n_shared >= 85 * (a.size + b.size - n_shared)
),
reached(doc_id, root) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT other, root FROM reached JOIN links USING (doc_id) WHERE root < other
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, coalesce(n_links, 0) AS n_links
FROM (SELECT doc_id, min(root) AS component_id FROM reached GROUP BY doc_id)
LEFT JOIN sizes USING (doc_id)
LEFT JOIN (SELECT doc_id, count(*) AS n_links FROM links GROUP BY doc_id) USING (doc_id)
"""
