SELECT source_id, source_group, count(fate) AS n_solutions,
       count(*) FILTER (fate = 'unbound') AS n_unbound,
       count(*) FILTER (fate = 'blank') AS n_blank,
       count(*) FILTER (fate = 'marker') AS n_marker,
       count(*) FILTER (fate = 'excluded') AS n_excluded,
       count(*) FILTER (fate = 'kept') AS n_kept
FROM harvest_sources LEFT JOIN solution_fates USING (source_id)
GROUP BY ALL
