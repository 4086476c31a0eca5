WITH texts AS (
    SELECT * EXCLUDE (text),
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM (SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents)
),
item_windows AS (
    SELECT CAST(id AS VARCHAR) AS item_id, size, array_to_string(words[first : first + size - 1], ' ') AS passage
    FROM (
        SELECT *, least(len(words), 10) AS size, unnest(range(1, len(words) - size + 2)) AS first
        FROM texts
        WHERE is_item AND len(words) > 0
    )
),
places AS (
    SELECT id, place, list(word) OVER (PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS onward
    FROM (SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts WHERE NOT is_item)
),
document_windows AS (
    SELECT id, place, array_to_string(onward[1 : size], ' ') AS passage
    FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM item_windows)) AS size FROM places)
),
hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id))) AS items
    FROM (
        SELECT id, item_id, unnest(range(place, place + size)) AS place
        FROM document_windows JOIN item_windows USING (passage)
    )
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.id IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
