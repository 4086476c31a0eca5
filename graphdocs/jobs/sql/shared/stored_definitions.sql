SELECT type_name, entry.feature_key, min(entry.datatype) AS datatype
FROM (SELECT type_name, unnest(definitions) AS entry FROM stored_schemas)
WHERE entry.feature_key IS NOT NULL AND entry.datatype IS NOT NULL
GROUP BY 1, 2
