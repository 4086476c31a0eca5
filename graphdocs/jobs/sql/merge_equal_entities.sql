SELECT coalesce(a.canonical_uri, g.s) AS s, p,
       coalesce(if(o_kind = 'uri', b.canonical_uri, NULL), g.o) AS o,
       o_kind, o_datatype, o_lang, count(*) AS n_merged
FROM (FROM main_graph UNION FROM linked_graph) g
LEFT JOIN sameas_clusters a ON a.node = g.s
LEFT JOIN sameas_clusters b ON b.node = g.o
WHERE is_resolved AND NOT (p = 'http://std.example/owl#sameAs' AND o_kind = 'uri')
GROUP BY 1, 2, 3, 4, 5, 6
