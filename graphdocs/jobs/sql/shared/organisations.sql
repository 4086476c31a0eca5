SELECT DISTINCT s
FROM linked_triples
WHERE p = 'http://std.example/rdf#type' AND o = 'http://linked.example/ontology/Organisation' AND o_kind = 'uri'
