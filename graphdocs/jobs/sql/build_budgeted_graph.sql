WITH entities AS (
    (FROM member_solutions ORDER BY s, p, o_kind, o, o_datatype, o_lang NULLS FIRST LIMIT 100000)
    UNION ALL
    (FROM neighbour_solutions ORDER BY s, p, o_kind, o, o_datatype, o_lang NULLS FIRST LIMIT 50000)
),
enrichments AS (
    (FROM linked_member_solutions ORDER BY s, p, o_kind, o, o_datatype, o_lang NULLS FIRST LIMIT 25000)
    UNION ALL
    (FROM linked_neighbour_solutions ORDER BY s, p, o_kind, o, o_datatype, o_lang NULLS FIRST LIMIT 20000)
),
pool AS (
    FROM entities WHERE is_resolved AND NOT regexp_matches(lower(p), 'wdt-statement|wdt-reference')
    UNION ALL
    FROM enrichments WHERE is_resolved
),
typed AS (
    SELECT s, coalesce(min(o) FILTER (p = 'http://std.example/rdf#type' AND o_kind = 'uri'), 'none') AS doc_type
    FROM pool
    GROUP BY s
),
features AS (FROM pool WHERE is_value AND p <> 'http://linked.example/property/establishedDate')
SELECT s AS doc_uri, doc_type, feature_key, o AS feature_value, count(o) AS copies
FROM typed LEFT JOIN features USING (s)
GROUP BY ALL
