SELECT feature_key,
       CASE WHEN ends_with(feature_key, 'label') THEN 'labelsGroup'
            WHEN ends_with(feature_key, ':name') THEN 'namesGroup' END AS search_group,
       count(DISTINCT doc_uri) AS n_documents, count(DISTINCT doc_type) AS n_types,
       count(*) AS n_values, count(DISTINCT feature_value) AS n_distinct,
       max(strlen(feature_value)) AS max_bytes, max(in_document) AS max_per_document
FROM (SELECT *, count(*) OVER (PARTITION BY doc_uri, feature_key) AS in_document FROM stored_values)
GROUP BY feature_key
