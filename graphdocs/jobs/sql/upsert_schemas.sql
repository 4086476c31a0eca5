SELECT *, if(type_name IN (SELECT type_name FROM stored_schemas), 'replaced', 'inserted') AS outcome
FROM infer_type_schema
UNION ALL
SELECT type_name, feature_key, datatype, 'kept'
FROM stored_schemas LEFT JOIN stored_definitions USING (type_name)
WHERE type_name NOT IN (SELECT type_name FROM infer_type_schema)
