-- One row per stored value, repeats kept.
SELECT * FROM (
    SELECT doc_uri, doc_type, entry.feature_key, unnest(entry.vals) AS feature_value
    FROM (SELECT doc_uri, doc_type, unnest(features) AS entry FROM stored_documents)
)
WHERE feature_key IS NOT NULL AND feature_value IS NOT NULL
