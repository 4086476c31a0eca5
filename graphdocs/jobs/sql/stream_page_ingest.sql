SELECT c.source_id, c.page_offset, c.fetch_id, c.n_solutions, count(*) FILTER (fate = 'kept') AS n_triples
FROM current_pages c LEFT JOIN solution_fates f ON f.fetch_id = c.fetch_id
GROUP BY ALL
