SELECT lookup_id,
       CASE count(DISTINCT n.doc_uri) WHEN 0 THEN 'unmatched' WHEN 1 THEN 'unique' ELSE 'ambiguous' END AS status,
       count(DISTINCT n.doc_uri) AS n_matches, min(n.doc_uri) AS doc_uri
FROM (SELECT *, regexp_extract_all(lower(lookup_text), '[\p{L}\p{M}\p{N}]+') AS tokens FROM name_lookups) l
LEFT JOIN stored_names n
    ON n.tokens = l.tokens AND len(n.tokens) > 0 AND n.doc_type = coalesce(l.wanted_type, n.doc_type)
GROUP BY lookup_id
