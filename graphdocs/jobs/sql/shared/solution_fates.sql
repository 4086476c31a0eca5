-- The triple of each current solution, and the first reason for which it is dropped.
SELECT x.fetch_id, x.row_no, x.source_id, x.page_offset, h.source_id IS NOT NULL AS source_known,
       sub.term_text AS s, pred.term_text AS p, obj.term_text AS o,
       obj.term_kind AS o_kind, obj.datatype AS o_datatype, obj.lang AS o_lang,
       CASE WHEN s IS NULL OR p IS NULL OR o IS NULL THEN 'unbound'
            WHEN o_kind = 'bnode' THEN 'blank'
            WHEN o_kind = 'literal' AND upper(o) = '+0000-00-00T00:00:00Z' THEN 'marker'
            WHEN list_bool_or([contains(lower(p), lower(e)) FOR e IN h.exclude_patterns]) THEN 'excluded'
            ELSE 'kept' END AS fate
FROM page_solutions x
LEFT JOIN harvest_sources h ON h.source_id = x.source_id
LEFT JOIN decode_result_pages sub
    ON sub.fetch_id = x.fetch_id AND sub.row_no = x.row_no AND sub.var_name = 'subject'
LEFT JOIN decode_result_pages pred
    ON pred.fetch_id = x.fetch_id AND pred.row_no = x.row_no AND pred.var_name = 'predicate'
LEFT JOIN decode_result_pages obj
    ON obj.fetch_id = x.fetch_id AND obj.row_no = x.row_no AND obj.var_name = 'object'
