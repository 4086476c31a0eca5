SELECT coalesce(endpoint, 'unknown') AS endpoint, date_trunc('hour', fetched_at) AS hour_start,
       count(*) AS n_fetches, count(*) FILTER (solutions IS NULL) AS n_failed,
       CAST(coalesce(sum(n_solutions), 0) AS BIGINT) AS n_solutions, n_failed / n_fetches AS failure_rate
FROM attempts LEFT JOIN harvest_sources USING (source_id)
GROUP BY 1, 2
