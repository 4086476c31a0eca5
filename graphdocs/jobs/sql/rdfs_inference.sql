WITH RECURSIVE stated AS (
    SELECT s, p, o, o_kind, o_datatype, o_lang FROM main_graph WHERE is_value OR o_kind <> 'literal'
),
entailed AS (
    FROM stated
    UNION
    SELECT if(a.p = 'http://std.example/rdfs#range', e.o, e.s),
           if(a.p = 'http://std.example/rdfs#subPropertyOf', a.o, 'http://std.example/rdf#type'),
           if(a.p = 'http://std.example/rdfs#subPropertyOf', e.o, a.o),
           if(a.p = 'http://std.example/rdfs#subPropertyOf', e.o_kind, 'uri'),
           if(a.p = 'http://std.example/rdfs#subPropertyOf', e.o_datatype, NULL),
           if(a.p = 'http://std.example/rdfs#subPropertyOf', e.o_lang, NULL)
    FROM (SELECT *, unnest([p, o]) AS term, unnest([true, false]) AS by_predicate FROM entailed) e
    JOIN ontology_triples a ON a.s = e.term
    WHERE CASE a.p
        WHEN 'http://std.example/rdfs#subPropertyOf' THEN by_predicate
        WHEN 'http://std.example/rdfs#domain' THEN by_predicate
        WHEN 'http://std.example/rdfs#range' THEN by_predicate AND e.o_kind <> 'literal'
        WHEN 'http://std.example/rdfs#subClassOf'
            THEN NOT by_predicate AND e.p = 'http://std.example/rdf#type' AND e.o_kind = 'uri'
    END
)
FROM entailed EXCEPT FROM stated
