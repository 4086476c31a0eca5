WITH extents AS (
    SELECT source_id, coalesce(row_limit, reported_count) AS total, coalesce(page_size, total) AS size
    FROM harvest_sources
    WHERE total > 0 AND size > 0
)
SELECT source_id, page_no, page_no * size AS page_offset, size AS page_limit,
       least(size, total - page_no * size) AS expected_rows
FROM (SELECT *, unnest(range((total + size - 1) // size)) AS page_no FROM extents)
