WITH checked AS (
    SELECT v.doc_uri, v.feature_key, d.datatype, v.feature_value AS text,
           CASE datatype
               WHEN 'http://std.example/xsd#integer' THEN regexp_full_match(text, '[+-]?\d+')
               WHEN 'http://std.example/xsd#decimal' THEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)')
               WHEN 'http://std.example/xsd#boolean' THEN text IN ('true', 'false', '1', '0')
               WHEN 'http://std.example/xsd#gYear' THEN regexp_full_match(text, '\d{4}') AND text <> '0000'
               WHEN 'http://std.example/xsd#date' THEN regexp_full_match(text, '\d{4}-\d\d-\d\d')
                   AND text[:4] <> '0000' AND TRY_CAST(text AS DATE) IS NOT NULL
               WHEN 'http://std.example/xsd#dateTime' THEN regexp_matches(text, '^\d{4}-\d\d-\d\dT')
                   AND text[:4] <> '0000' AND TRY_CAST(text[:10] AS DATE) IS NOT NULL
                   AND regexp_full_match(
                       text[12:], '([01]\d|2[0-3])(:[0-5]\d){2}(\.\d+)?(Z|[+-]((0\d|1[0-3]):[0-5]\d|14:00))?'
                   )
           END AS is_valid
    FROM stored_values v
    LEFT JOIN stored_definitions d ON d.type_name = v.doc_type AND d.feature_key = v.feature_key
    WHERE v.doc_type IN (SELECT type_name FROM stored_schemas)
)
SELECT doc_uri, feature_key, if(datatype IS NULL, 'unknown_key', 'bad_value') AS problem, count(*) AS n_values
FROM checked
WHERE datatype IS NULL OR NOT is_valid
GROUP BY ALL
UNION ALL
SELECT doc_uri, NULL, 'unknown_type', n_values
FROM stored_summaries
WHERE doc_type NOT IN (SELECT type_name FROM stored_schemas)
