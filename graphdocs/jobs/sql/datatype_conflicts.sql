SELECT type_name, p, o_datatype AS datatype, count(*) AS n_values, count(DISTINCT s) AS n_subjects,
       n_values / sum(n_values) OVER property AS share,
       o_datatype = min(o_datatype) OVER property AS is_chosen,
       row_number() OVER (property ORDER BY n_values DESC, o_datatype) = 1 AS is_commonest
FROM main_graph JOIN main_types USING (s)
WHERE is_value
GROUP BY type_name, p, o_datatype
WINDOW property AS (PARTITION BY type_name, p)
QUALIFY count(*) OVER property > 1
