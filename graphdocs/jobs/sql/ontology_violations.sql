WITH classes AS (
    SELECT DISTINCT s, o FROM main_graph
    WHERE o_kind = 'uri' AND p IN ('http://std.example/rdf#type', 'http://kb.example/prop/direct/instanceOf')
)
SELECT s, 'functional' AS violation, p AS term_uri, count(*) AS n_offending
FROM main_graph
WHERE is_resolved AND p IN (
    SELECT s FROM ontology_triples
    WHERE p = 'http://std.example/rdf#type' AND o = 'http://std.example/owl#FunctionalProperty'
)
GROUP BY s, p
HAVING count(*) > 1
UNION ALL
SELECT s, 'literal_object', p, count(*)
FROM main_graph
WHERE is_value AND p IN (
    SELECT s FROM ontology_triples
    WHERE p = 'http://std.example/rdfs#range' AND starts_with(o, 'http://kb.example/class/')
)
GROUP BY s, p
UNION ALL
SELECT a.s, 'disjoint', a.o, count(DISTINCT b.o)
FROM classes a
JOIN classes b ON b.s = a.s
JOIN ontology_triples axiom ON axiom.s = a.o AND axiom.o = b.o
WHERE axiom.p = 'http://std.example/owl#disjointWith'
GROUP BY a.s, a.o
