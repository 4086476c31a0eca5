-- Each add or delete of the change feed once.
SELECT * REPLACE (
           CASE WHEN o_kind = 'literal' THEN coalesce(
               o_datatype, if(o_lang IS NULL, 'http://std.example/xsd#string', 'http://std.example/rdf#langString')
           ) END AS o_datatype,
           CASE WHEN o_kind = 'literal' THEN o_lang END AS o_lang
       ),
       o_kind = 'literal' AND upper(o) <> '+0000-00-00T00:00:00Z' AS is_value,
       o_kind = 'uri' OR is_value AS is_resolved,
       translate(coalesce(nullif(split_part(p, '://', 2), ''), p), './', '_:') AS feature_key
FROM (SELECT DISTINCT * FROM triple_changes WHERE change_op IN ('add', 'delete'))
