SELECT triple_id, s, p, is_value AS is_literal, if(is_value, NULL, o) AS object_uri,
       if(is_value, o, NULL) AS literal_value, o_datatype AS datatype, o_lang AS lang
FROM main_rows
WHERE is_resolved
