WITH sizes AS (
    SELECT type_name, count(DISTINCT s) AS size FROM main_graph JOIN main_types USING (s) WHERE is_resolved GROUP BY ALL
)
SELECT type_name, lower(regexp_extract(o_lang, '^[^-]*')) AS language,
       count(DISTINCT s) AS n_subjects, n_subjects / max(size) AS coverage
FROM main_graph JOIN main_types USING (s) JOIN sizes USING (type_name)
WHERE p = 'http://std.example/rdfs#label' AND is_value AND regexp_matches(o, '[^ \t\r\n]')
GROUP BY 1, 2
