WITH checked AS (
    SELECT triple_id, o_datatype AS datatype, o AS text,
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
    FROM entity_triples
    WHERE o_kind = 'literal'
)
SELECT triple_id, datatype, is_valid,
       if(is_valid AND regexp_matches(datatype, '#(integer|decimal|gYear)$'), TRY_CAST(text AS DOUBLE), NULL)
           AS number_value,
       if(is_valid AND contains(datatype, '#date'), TRY_CAST(text[:10] AS DATE), NULL) AS date_value
FROM checked
WHERE is_valid IS NOT NULL
