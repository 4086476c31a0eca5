WITH known AS (SELECT s, p, o, o_kind, o_datatype, o_lang FROM main_graph WHERE is_resolved),
with_inverses AS (
    FROM known
    UNION
    SELECT o, 'http://kb.example/prop/direct/subsidiary', s, 'uri', NULL, NULL
    FROM known
    WHERE p = 'http://kb.example/prop/direct/parent' AND o_kind = 'uri'
),
with_labels AS (
    FROM with_inverses
    UNION
    SELECT link.s, link.p || '_label', named.o, named.o_kind, named.o_datatype, named.o_lang
    FROM with_inverses link JOIN with_inverses named ON named.s = link.o
    WHERE link.o_kind = 'uri'
      AND link.p IN ('http://kb.example/prop/direct/country',
                     'http://kb.example/prop/direct/headquarters',
                     'http://kb.example/prop/direct/subsidiary')
      AND named.p = 'http://std.example/rdfs#label' AND named.o_lang = 'en'
)
FROM with_labels EXCEPT FROM known
