SELECT s, p, subject_type, min(o_datatype) AS datatype
FROM main_graph JOIN main_types USING (s)
WHERE is_value AND p <> 'http://linked.example/property/establishedDate'
GROUP BY ALL
