WITH pool AS (FROM company_pool),
typed AS (
    SELECT s, coalesce(min(o) FILTER (p = 'http://std.example/rdf#type' AND o_kind = 'uri'), 'none') AS doc_type
    FROM pool
    GROUP BY s
),
features AS (FROM pool WHERE is_value AND p <> 'http://linked.example/property/establishedDate')
SELECT s AS doc_uri, doc_type, feature_key, o AS feature_value, count(o) AS copies
FROM typed LEFT JOIN features USING (s)
GROUP BY ALL
