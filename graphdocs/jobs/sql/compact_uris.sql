WITH uses AS (
    SELECT unnest([if(s_kind = 'uri', s, NULL), p, if(o_kind = 'uri', o, NULL)]) AS uri
    FROM (FROM entity_triples UNION ALL FROM linked_triples)
)
SELECT uri, prefix_name, prefix_name || ':' || substr(uri, length(base_uri) + 1) AS short_form, n_uses
FROM (SELECT uri, count(*) AS n_uses FROM uses WHERE uri IS NOT NULL GROUP BY uri)
LEFT JOIN uri_prefixes ON starts_with(uri, base_uri)
QUALIFY row_number() OVER (PARTITION BY uri ORDER BY length(base_uri) DESC, prefix_name) = 1
