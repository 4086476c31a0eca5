WITH named AS (
    SELECT in_main, s, regexp_replace(lower(min(o)), '[^\p{L}\p{N}]', '', 'g') AS name
    FROM (
        SELECT *, true AS in_main FROM main_graph
        UNION ALL
        SELECT *, false FROM linked_graph WHERE s NOT IN (SELECT s FROM sameas_claims)
    )
    WHERE p = 'http://std.example/rdfs#label' AND is_value AND o_lang = 'en'
    GROUP BY in_main, s
),
grams AS (
    SELECT in_main, s, len(trigrams) AS size, unnest(trigrams) AS gram
    FROM (SELECT *, list_distinct([substr(name, i, 3) FOR i IN range(1, length(name) - 1)]) AS trigrams FROM named)
)
SELECT l.s AS linked_uri, m.s AS entity_uri, count(*) / (l.size + m.size - count(*)) AS similarity
FROM grams l JOIN grams m ON m.gram = l.gram
WHERE m.in_main AND NOT l.in_main
GROUP BY l.s, m.s, l.size, m.size
HAVING similarity >= 0.7
