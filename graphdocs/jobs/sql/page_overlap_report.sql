WITH contents AS (
    SELECT fetch_id, row_no,
           list((var_name, term_kind, term_text, datatype, lang) ORDER BY var_name) AS terms
    FROM decode_result_pages
    GROUP BY ALL
),
different AS (
    SELECT source_id, terms, count(*) AS copies, count(DISTINCT page_offset) AS pages
    FROM page_solutions LEFT JOIN contents USING (fetch_id, row_no)
    GROUP BY ALL
)
SELECT source_id, n_pages, CAST(coalesce(sum(copies), 0) AS BIGINT) AS n_solutions,
       count(copies) AS n_distinct, count(*) FILTER (pages > 1) AS n_overlapping
FROM (SELECT source_id, count(*) AS n_pages FROM current_pages GROUP BY ALL)
LEFT JOIN different USING (source_id)
GROUP BY source_id, n_pages
