WITH tried AS (
    SELECT source_id, page_offset, count(*) AS n, count(*) FILTER (solutions IS NULL) AS failed
    FROM attempts
    GROUP BY ALL
)
SELECT source_id, page_offset,
       CASE WHEN n IS NULL THEN 'missing' WHEN n = failed THEN 'failed' ELSE 'ok' END AS status,
       coalesce(n, 0) AS n_attempts, coalesce(failed, 0) AS n_failed, n_solutions,
       greatest(expected_rows - coalesce(n_solutions, 0), 0) AS shortfall
FROM page_plan
LEFT JOIN tried USING (source_id, page_offset)
LEFT JOIN current_pages USING (source_id, page_offset)
