-- Every subject of the main graph with its smallest type.
SELECT s,
       min(o) FILTER (p = 'http://std.example/rdf#type' AND o_kind = 'uri') AS subject_type,
       coalesce(subject_type, 'none') AS type_name
FROM entity_triples
GROUP BY s
