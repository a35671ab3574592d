"""DuckDB reference queries for the results that can be expressed in plain SQL."""

BENCHMARK_HITS = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL SELECT NULL, item_id, text FROM benchmark
), split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT item_id, least(len(words), 10) AS size,
           array_to_string(words[start : start + 9], ' ') AS phrase
    FROM split, unnest(range(1, greatest(len(words) - 9, 1) + 1)) AS starts(start)
    WHERE doc_id IS NULL AND len(words) > 0
), stretches AS (
    SELECT doc_id, start, size, array_to_string(words[start : start + size - 1], ' ') AS phrase
    FROM split, (SELECT DISTINCT size FROM windows),
         unnest(range(1, len(words) - size + 2)) AS starts(start)
    WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS word
          FROM stretches JOIN windows USING (phrase, size))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
"""

PAGE_RECORDS = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       if(payload_bytes >= 100 AND original < page_id, 'revisit', 'response') AS record_type,
       if(payload_bytes >= 100 AND original < page_id, original, NULL) AS refers_to
FROM payloads
"""
