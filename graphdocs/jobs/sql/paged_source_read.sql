SELECT triple_id, (row_number() OVER (ORDER BY triple_id) - 1) // 10000 AS page_no,
       s, s_kind, p, o, o_kind, o_datatype, o_lang
FROM entity_triples
