SELECT search_group, token, doc_uri, count(*) AS n_occurrences,
       count(*) OVER (PARTITION BY search_group, token) AS n_documents
FROM (SELECT *, unnest(tokens) AS token FROM stored_names)
GROUP BY search_group, token, doc_uri
