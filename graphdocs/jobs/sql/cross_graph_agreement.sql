WITH axioms AS (
    SELECT DISTINCT o AS main_predicate, s AS linked_predicate
    FROM ontology_triples
    WHERE p = 'http://std.example/owl#equivalentProperty'
),
links AS (SELECT s AS linked_uri, o AS entity_uri FROM sameas_claims WHERE o_kind = 'uri'),
of_main AS (
    SELECT DISTINCT entity_uri, axioms.*, g.o, true AS in_main
    FROM links JOIN main_graph g ON g.s = entity_uri AND g.is_value JOIN axioms ON g.p = main_predicate
),
of_linked AS (
    SELECT DISTINCT entity_uri, axioms.*, g.o, true AS in_linked
    FROM links JOIN linked_graph g ON g.s = linked_uri AND g.is_value JOIN axioms ON g.p = linked_predicate
)
SELECT entity_uri, main_predicate, linked_predicate, count(in_main) AS n_main, count(in_linked) AS n_linked,
       count(*) FILTER (in_main AND in_linked) AS n_shared,
       CASE WHEN n_linked = 0 THEN 'only_main'
            WHEN n_main = 0 THEN 'only_linked'
            WHEN n_shared = greatest(n_main, n_linked) THEN 'agree'
            WHEN n_shared = 0 THEN 'conflict'
            ELSE 'overlap' END AS verdict
FROM of_main FULL JOIN of_linked USING (entity_uri, main_predicate, linked_predicate, o)
GROUP BY 1, 2, 3
