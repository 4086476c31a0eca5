SELECT m.s AS entity_uri, l.s AS linked_uri, m.o, m.o_kind, m.o_datatype, m.o_lang
FROM main_graph m
JOIN linked_graph l ON m.o = l.o AND m.o_kind = l.o_kind
    AND m.o_datatype IS NOT DISTINCT FROM l.o_datatype AND m.o_lang IS NOT DISTINCT FROM l.o_lang
WHERE m.p = 'http://kb.example/prop/direct/registryCode'
  AND l.p = 'http://linked.example/property/registryCode'
  AND m.o_kind <> 'bnode'
