WITH renewed AS (
    SELECT doc_uri, doc_type, count(DISTINCT feature_key) AS n_keys, CAST(sum(copies) AS BIGINT) AS n_values,
           list((feature_key, feature_value, copies) ORDER BY feature_key, feature_value) AS content
    FROM stream_document_upsert
    GROUP BY doc_uri, doc_type
)
SELECT doc_uri,
       CASE WHEN a.doc_type IS NULL AND b.doc_type IS NULL THEN 'absent'
            WHEN a.doc_type IS NULL THEN 'created'
            WHEN b.doc_type IS NULL THEN 'deleted'
            WHEN a.doc_type = b.doc_type AND a.content IS NOT DISTINCT FROM b.content THEN 'unchanged'
            ELSE 'updated' END AS outcome,
       b.doc_type, coalesce(b.n_keys, 0) AS n_keys, coalesce(b.n_values, 0) AS n_values
FROM (SELECT DISTINCT s AS doc_uri FROM edit_rows)
LEFT JOIN fresh_summaries a USING (doc_uri)
LEFT JOIN renewed b USING (doc_uri)
