WITH fields AS (
    SELECT *, 'features.' || feature_key AS field_name FROM build_company_graph
    UNION ALL
    SELECT *, 'labelsGroup' FROM build_company_graph WHERE ends_with(feature_key, 'label')
    UNION ALL
    SELECT *, 'namesGroup' FROM build_company_graph WHERE ends_with(feature_key, ':name')
)
SELECT doc_uri, doc_type, field_name, feature_value AS field_value, CAST(sum(copies) AS BIGINT) AS copies
FROM fields
GROUP BY ALL
