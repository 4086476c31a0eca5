SELECT doc_uri, doc_type,
       CASE WHEN ends_with(feature_key, 'label') THEN 'labelsGroup'
            WHEN ends_with(feature_key, ':name') THEN 'namesGroup' END AS search_group,
       feature_value AS group_value, CAST(sum(copies) AS BIGINT) AS copies
FROM entity_documents
WHERE search_group IS NOT NULL
GROUP BY ALL
