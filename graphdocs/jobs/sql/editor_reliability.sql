WITH exported AS (SELECT [s, p, o, o_kind, o_datatype, o_lang] AS triple, 'add' AS first_op FROM main_graph),
judged AS (
    SELECT editor,
           change_op = coalesce(lag(change_op) OVER in_time, first_op, 'delete') AS is_idle,
           min(change_op) OVER from_here <> max(change_op) OVER from_here AS is_contradicted
    FROM (SELECT *, [s, p, o, o_kind, o_datatype, o_lang] AS triple FROM edit_rows) e
    LEFT JOIN exported ON e.triple IS NOT DISTINCT FROM exported.triple
    WINDOW in_time AS (PARTITION BY e.triple ORDER BY changed_at, change_id),
           from_here AS (PARTITION BY e.triple ORDER BY changed_at DESC, change_id DESC)
)
SELECT editor, count(*) AS n_edits, count(*) FILTER (is_idle) AS n_idle,
       count(*) FILTER (is_contradicted AND NOT is_idle) AS n_undone
FROM judged
GROUP BY editor
