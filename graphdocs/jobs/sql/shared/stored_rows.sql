-- The stored documents as feature rows.
SELECT d.doc_uri, d.doc_type, feature_key, feature_value, count(feature_value) AS copies
FROM stored_documents d LEFT JOIN stored_values v ON v.doc_uri = d.doc_uri
GROUP BY ALL
