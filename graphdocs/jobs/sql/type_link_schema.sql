SELECT a.type_name AS subject_type, g.p, coalesce(b.type_name, 'external') AS object_type,
       count(*) AS n_links, count(DISTINCT g.s) AS n_subjects, count(DISTINCT g.o) AS n_objects
FROM main_graph g
JOIN main_types a ON a.s = g.s
LEFT JOIN main_types b ON b.s = g.o
WHERE g.o_kind = 'uri' AND g.p <> 'http://std.example/rdf#type'
GROUP BY 1, 2, 3
