SELECT doc_uri, feature_key, feature_value,
       coalesce(s.copies, 0) AS stored_copies, coalesce(f.copies, 0) AS fresh_copies,
       CASE WHEN stored_copies = 0 THEN 'added' WHEN fresh_copies = 0 THEN 'removed' ELSE 'recounted' END
           AS difference
FROM stored_rows s FULL JOIN entity_documents f USING (doc_uri, feature_key, feature_value)
WHERE stored_copies <> fresh_copies
  AND doc_uri IN (SELECT doc_uri FROM stored_documents INTERSECT SELECT doc_uri FROM entity_documents)
