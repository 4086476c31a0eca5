SELECT o AS target_uri, count(*) FILTER (in_main) AS n_main_links,
       count(*) FILTER (NOT in_main) AS n_linked_links,
       count(DISTINCT p) AS n_predicates, min(s) AS first_referrer
FROM (SELECT *, true AS in_main FROM main_graph UNION ALL SELECT *, false FROM linked_graph)
WHERE o_kind = 'uri' AND starts_with(o, 'http://kb.example/') AND o NOT IN (SELECT s FROM entity_triples)
GROUP BY o
