WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), item_windows AS (
    SELECT id, width, unnest(list_transform(range(len(words) - width + 1), lambda s: words[s + 1:s + width])) AS phrase
    FROM (SELECT id, words, least(len(words), 10) AS width FROM texts WHERE is_item AND len(words) > 0)
), document_windows AS (
    SELECT row_id, unnest(range(len(words) - width + 1)) AS start,
           unnest(list_transform(range(len(words) - width + 1), lambda s: words[s + 1:s + width])) AS phrase
    FROM texts JOIN (SELECT DISTINCT width FROM item_windows) ON width <= len(words)
    WHERE NOT is_item
), hits AS (
    SELECT row_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT id::VARCHAR)) AS items
    FROM (SELECT row_id, id, unnest(range(start, start + width)) AS place FROM document_windows JOIN item_windows USING (phrase))
    GROUP BY row_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(list_count(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (row_id)
WHERE NOT is_item
