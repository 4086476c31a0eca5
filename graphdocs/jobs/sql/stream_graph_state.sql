SELECT s, p, o, o_kind, o_datatype, o_lang, change_op = 'add' AS is_present, change_id, changed_at
FROM edit_rows
QUALIFY row_number() OVER (
    PARTITION BY s, p, o, o_kind, o_datatype, o_lang ORDER BY changed_at DESC, change_id DESC
) = 1
