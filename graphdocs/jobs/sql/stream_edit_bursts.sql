WITH marked AS (
    SELECT *, changed_at > lag(changed_at) OVER (PARTITION BY s ORDER BY changed_at) + INTERVAL 30 MINUTE AS opens
    FROM edit_rows
)
SELECT s, min(changed_at) AS first_edit, max(changed_at) AS last_edit,
       count(*) FILTER (change_op = 'add') AS n_adds, count(*) FILTER (change_op = 'delete') AS n_deletes
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY s ORDER BY changed_at) AS burst FROM marked)
GROUP BY s, burst
