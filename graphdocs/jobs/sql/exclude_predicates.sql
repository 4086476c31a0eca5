SELECT triple_id, s, p, o, o_kind, o_datatype, o_lang
FROM entity_triples
WHERE NOT regexp_matches(lower(p), 'wdt-statement|wdt-reference')
