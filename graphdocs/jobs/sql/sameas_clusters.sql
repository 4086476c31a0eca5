WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([s, o]) AS a, unnest([o, s]) AS b
    FROM (FROM main_graph UNION FROM linked_graph)
    WHERE p = 'http://std.example/owl#sameAs' AND o_kind = 'uri'
),
equal(node, other) AS (
    SELECT a, a FROM links
    UNION
    SELECT node, b FROM equal JOIN links ON a = other
)
SELECT node,
       coalesce(min(other) FILTER (starts_with(other, 'http://kb.example/entity/')), min(other)) AS canonical_uri,
       count(*) AS cluster_size, count(*) FILTER (starts_with(other, 'http://kb.example/entity/')) AS n_main
FROM equal
GROUP BY node
