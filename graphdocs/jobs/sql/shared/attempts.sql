-- Each fetch once, with its solutions if the response is good.
SELECT *, len(solutions) AS n_solutions
FROM (
    SELECT * EXCLUDE (response_body),
           CASE WHEN http_status = 200 AND json_valid(response_body) THEN
               CASE WHEN json_type(response_body, '$.results.bindings') = 'ARRAY'
                    THEN json_extract(response_body, '$.results.bindings[*]') END
           END AS solutions
    FROM (SELECT DISTINCT * FROM result_pages)
)
