SELECT DISTINCT s
FROM entity_triples
WHERE p = 'http://kb.example/prop/direct/instanceOf' AND o = 'http://kb.example/class/Company' AND o_kind = 'uri'
