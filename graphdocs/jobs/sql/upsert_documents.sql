SELECT doc_uri, coalesce(f.doc_type, s.doc_type) AS doc_type,
       CASE WHEN s.doc_type IS NULL THEN 'inserted'
            WHEN f.doc_type IS NULL THEN 'kept'
            WHEN f.doc_type = s.doc_type AND f.content IS NOT DISTINCT FROM s.content THEN 'unchanged'
            ELSE 'replaced' END AS outcome,
       coalesce(f.n_keys, s.n_keys) AS n_keys, coalesce(f.n_values, s.n_values) AS n_values
FROM fresh_summaries f FULL JOIN stored_summaries s USING (doc_uri)
