WITH RECURSIVE walks(s, first_p, path) AS (
    SELECT DISTINCT s, p, [o] FROM entity_triples WHERE s_kind = 'uri' AND o_kind = 'bnode'
    UNION
    SELECT w.s, first_p, list_append(path, g.o)
    FROM walks w JOIN main_graph g ON g.s = path[-1]
    WHERE g.o_kind = 'bnode' AND NOT list_contains(path, g.o)
)
SELECT w.s, first_p, g.p, g.o AS feature_value, CAST(min(len(path)) AS INTEGER) AS depth
FROM walks w JOIN main_graph g ON g.s = path[-1]
WHERE g.is_value
GROUP BY 1, 2, 3, 4
