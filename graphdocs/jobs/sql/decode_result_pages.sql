WITH terms AS (
    SELECT fetch_id, row_no, source_id, member.key AS var_name,
           replace(member.value ->> 'type', 'typed-literal', 'literal') AS term_kind,
           member.value ->> 'value' AS term_text,
           member.value ->> 'datatype' AS stated,
           member.value ->> '$."xml:lang"' AS tag
    FROM page_solutions, json_each(solution) member
)
SELECT fetch_id, row_no, var_name, source_id, term_kind, term_text,
       CASE WHEN term_kind = 'literal' THEN coalesce(
           stated, if(tag IS NULL, 'http://std.example/xsd#string', 'http://std.example/rdf#langString')
       ) END AS datatype,
       CASE WHEN term_kind = 'literal' THEN tag END AS lang
FROM terms
WHERE term_text IS NOT NULL AND term_kind IN ('uri', 'bnode', 'literal')
