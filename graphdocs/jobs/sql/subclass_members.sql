WITH RECURSIVE steps AS (
    SELECT DISTINCT s, o FROM ontology_triples WHERE p = 'http://std.example/rdfs#subClassOf'
),
direct AS (
    SELECT DISTINCT s, o FROM main_graph
    WHERE o_kind = 'uri' AND p IN ('http://std.example/rdf#type', 'http://kb.example/prop/direct/instanceOf')
),
walks(path) AS (
    SELECT DISTINCT [o] FROM direct
    UNION ALL
    SELECT list_append(path, o) FROM walks JOIN steps ON s = path[-1] WHERE NOT list_contains(path, o)
)
SELECT s, path[-1] AS class_uri, CAST(min(len(path)) - 1 AS INTEGER) AS distance
FROM direct JOIN walks ON path[1] = o
GROUP BY 1, 2
