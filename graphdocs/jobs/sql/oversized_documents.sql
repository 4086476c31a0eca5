SELECT doc_uri, CAST(row_number() OVER (ORDER BY n_bytes DESC, doc_uri) AS INTEGER) AS size_rank,
       doc_type, n_values, n_bytes, n_distinct_values, n_distinct_bytes
FROM (
    SELECT doc_uri, doc_type, CAST(sum(copies) AS BIGINT) AS n_values,
           CAST(coalesce(sum(copies * strlen(feature_value)), 0) AS BIGINT) AS n_bytes,
           count(feature_value) AS n_distinct_values,
           CAST(coalesce(sum(strlen(feature_value)), 0) AS BIGINT) AS n_distinct_bytes
    FROM build_company_graph
    GROUP BY ALL
)
QUALIFY size_rank <= 100
