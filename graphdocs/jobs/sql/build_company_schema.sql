WITH pool AS (FROM company_pool),
typed AS (
    SELECT s, coalesce(min(o) FILTER (p = 'http://std.example/rdf#type' AND o_kind = 'uri'), 'none') AS type_name
    FROM pool
    GROUP BY s
),
features AS (FROM pool WHERE is_value AND p <> 'http://linked.example/property/establishedDate')
SELECT 'schemas/kg:subjects' AS resource_name, type_name, feature_key, min(o_datatype) AS datatype
FROM (SELECT DISTINCT type_name FROM typed)
LEFT JOIN (FROM features JOIN typed USING (s)) USING (type_name)
GROUP BY ALL
