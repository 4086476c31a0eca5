WITH graph AS (FROM main_graph WHERE is_resolved),
members AS (
    SELECT s, coalesce(o, 'none') AS type_name, count(*) OVER (PARTITION BY coalesce(o, 'none')) AS type_size
    FROM (SELECT DISTINCT s FROM graph)
    LEFT JOIN (FROM graph WHERE p = 'http://std.example/rdf#type' AND o_kind = 'uri') USING (s)
),
uses AS (SELECT s, p, count(*) AS n, min(o_kind) AS low, max(o_kind) AS high FROM graph GROUP BY ALL)
SELECT type_name, p, count(*) AS n_subjects, count(*) / max(type_size) AS coverage,
       min(n) AS min_objects, max(n) AS max_objects,
       if(min(low) = max(high), min(low), 'mixed') AS object_kind
FROM uses JOIN members USING (s)
GROUP BY type_name, p
