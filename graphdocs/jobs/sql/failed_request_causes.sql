WITH owed AS (
    SELECT plan.source_id, plan.page_offset, expected_rows
    FROM page_plan plan JOIN harvest_sources USING (source_id)
    WHERE row_limit IS NULL OR EXISTS (
        FROM current_pages later
        WHERE later.source_id = plan.source_id AND later.page_offset > plan.page_offset AND later.n_solutions > 0
    )
),
judged AS (
    SELECT source_id, tried.fetch_id, page_offset, endpoint, query_text,
           CASE WHEN tried.http_status IS NULL THEN 'no_response'
                WHEN tried.http_status = 429 THEN 'throttled'
                WHEN tried.http_status BETWEEN 400 AND 499 THEN 'rejected'
                WHEN tried.http_status <> 200 THEN 'bad_status'
                WHEN (json_valid(response_body) AND regexp_matches(response_body, '^\s*[{]')) IS NOT TRUE THEN 'bad_body'
                WHEN tried.solutions IS NULL THEN 'no_results'
                WHEN tried.n_solutions < expected_rows THEN 'short' END AS cause,
           tried.http_status, response_body,
           (latest.n_solutions >= coalesce(expected_rows, 0)) IS TRUE AS recovered
    FROM attempts tried
    JOIN (SELECT DISTINCT fetch_id, response_body FROM result_pages) USING (fetch_id)
    LEFT JOIN owed USING (source_id, page_offset)
    LEFT JOIN current_pages latest USING (source_id, page_offset)
    LEFT JOIN harvest_sources USING (source_id)
)
FROM judged WHERE cause IS NOT NULL
UNION ALL BY NAME
SELECT source_id, endpoint, query_text, 'count_failed' AS cause, false AS recovered
FROM harvest_sources
WHERE row_limit IS NULL AND reported_count IS NULL
