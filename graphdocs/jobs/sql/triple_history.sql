WITH events AS (
    SELECT s, p, o, o_kind, o_datatype, o_lang, changed_at, change_id, change_op FROM edit_rows
    UNION ALL
    SELECT *, NULL, NULL, 'add' FROM (
        SELECT s, p, o, o_kind, o_datatype, o_lang FROM main_graph
        INTERSECT
        SELECT s, p, o, o_kind, o_datatype, o_lang FROM edit_rows
    )
),
turns AS (
    FROM events
    QUALIFY change_op <> lag(change_op, 1, 'delete') OVER (
        PARTITION BY s, p, o, o_kind, o_datatype, o_lang ORDER BY changed_at NULLS FIRST, change_id
    )
)
SELECT s, p, o, o_kind, o_datatype, o_lang,
       CAST(count(*) FILTER (change_op = 'add') OVER in_time AS INTEGER) AS period_no,
       changed_at AS valid_from, lead(changed_at) OVER in_time AS valid_to
FROM turns
WINDOW in_time AS (PARTITION BY s, p, o, o_kind, o_datatype, o_lang ORDER BY changed_at NULLS FIRST, change_id)
QUALIFY change_op = 'add'
