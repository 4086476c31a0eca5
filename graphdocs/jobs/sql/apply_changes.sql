SELECT s, p, o, o_kind, o_datatype, o_lang, change_id FROM stream_graph_state WHERE is_present
UNION ALL
SELECT *, NULL FROM (
    SELECT s, p, o, o_kind, o_datatype, o_lang FROM main_graph
    EXCEPT
    SELECT s, p, o, o_kind, o_datatype, o_lang FROM edit_rows
)
