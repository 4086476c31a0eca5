SELECT fetch_id, source_id, page_offset,
       CAST(generate_subscripts(solutions, 1) - 1 AS INTEGER) AS row_no,
       unnest(solutions) AS solution
FROM current_pages
