SELECT s, p, subject_type, count(*) AS n_objects, count(*) FILTER (is_value) AS n_literals,
       count(DISTINCT (o, o_kind, o_datatype, o_lang)) AS n_distinct, min(o) AS min_text, max(o) AS max_text
FROM main_rows JOIN main_types USING (s)
WHERE is_resolved
GROUP BY ALL
