WITH RECURSIVE steps AS (
    SELECT s, o FROM main_graph
    WHERE o_kind <> 'literal' AND NOT regexp_matches(lower(p), 'wdt-statement|wdt-reference')
),
reached(node, hops, nearest_member) USING KEY (node) AS (
    SELECT s, 0, s FROM companies
    UNION ALL
    SELECT o, min(hops) + 1, min(nearest_member)
    FROM reached JOIN steps ON s = node
    WHERE o NOT IN (SELECT node FROM recurring.reached)
    GROUP BY o
)
FROM reached
