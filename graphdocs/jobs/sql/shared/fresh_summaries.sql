SELECT doc_uri, doc_type, count(DISTINCT feature_key) AS n_keys, CAST(sum(copies) AS BIGINT) AS n_values,
       list((feature_key, feature_value, copies) ORDER BY feature_key, feature_value) AS content
FROM entity_documents
GROUP BY doc_uri, doc_type
