WITH RECURSIVE steps AS (
    SELECT s, o FROM main_graph WHERE p = 'http://kb.example/prop/direct/locatedIn' AND o_kind = 'uri' AND s <> o
),
walks(path) AS (
    SELECT [s, o] FROM steps
    UNION ALL
    SELECT list_append(path, o) FROM walks JOIN steps ON s = path[-1] WHERE NOT list_contains(path, o)
)
SELECT path[1] AS place, path[-1] AS container, CAST(min(len(path)) - 1 AS INTEGER) AS distance
FROM walks
GROUP BY 1, 2
