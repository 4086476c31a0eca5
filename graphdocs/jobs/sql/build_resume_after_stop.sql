SELECT doc_uri, doc_type, true AS rebuilt,
       count(DISTINCT feature_key) AS n_keys, CAST(sum(copies) AS BIGINT) AS n_values
FROM build_from_saved_pages
GROUP BY doc_uri, doc_type
UNION ALL
SELECT doc_uri, doc_type, false, n_keys, n_values
FROM stored_summaries
WHERE doc_uri NOT IN (SELECT doc_uri FROM build_from_saved_pages)
