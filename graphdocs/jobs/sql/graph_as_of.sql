WITH last_edits AS (
    FROM edit_rows
    WHERE changed_at <= TIMESTAMP '2024-03-08 00:00:00'
    QUALIFY row_number() OVER (
        PARTITION BY s, p, o, o_kind, o_datatype, o_lang ORDER BY changed_at DESC, change_id DESC
    ) = 1
)
SELECT s, p, o, o_kind, o_datatype, o_lang, change_id FROM last_edits WHERE change_op = 'add'
UNION ALL
SELECT *, NULL FROM (
    SELECT s, p, o, o_kind, o_datatype, o_lang FROM main_graph
    EXCEPT
    SELECT s, p, o, o_kind, o_datatype, o_lang FROM last_edits
)
