WITH stored AS (
    SELECT type_name, feature_key, datatype FROM stored_schemas LEFT JOIN stored_definitions USING (type_name)
),
compared AS (
    SELECT coalesce(s.type_name, f.type_name) AS name, coalesce(s.feature_key, f.feature_key) AS key,
           CASE WHEN s.type_name IS NULL THEN 'added'
                WHEN f.type_name IS NULL THEN 'removed'
                WHEN s.datatype <> f.datatype THEN 'retyped' END AS drift,
           s.datatype AS stored_datatype, f.datatype AS fresh_datatype
    FROM stored s
    FULL JOIN infer_type_schema f
        ON f.type_name = s.type_name AND f.feature_key IS NOT DISTINCT FROM s.feature_key
)
SELECT name AS type_name, key AS feature_key, drift,
       CASE WHEN name NOT IN (SELECT type_name FROM stored) THEN 'new'
            WHEN name NOT IN (SELECT type_name FROM infer_type_schema) THEN 'gone'
            ELSE 'known' END AS type_state,
       stored_datatype, fresh_datatype
FROM compared
WHERE drift IS NOT NULL
  AND (key IS NOT NULL
       OR name NOT IN (SELECT type_name FROM stored INTERSECT SELECT type_name FROM infer_type_schema))
