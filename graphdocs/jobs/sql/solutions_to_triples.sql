SELECT fetch_id, row_no, source_id, s, p, o, o_kind, o_datatype, o_lang
FROM solution_fates
WHERE fate IN ('kept', 'excluded')
