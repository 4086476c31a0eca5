SELECT DISTINCT s, p, o, o_kind, o_datatype, o_lang, is_value, is_resolved, feature_key FROM linked_rows
