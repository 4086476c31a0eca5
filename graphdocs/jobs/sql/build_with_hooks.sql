WITH harvested AS (SELECT s, p, o, o_kind, o_datatype, o_lang FROM company_pool),
with_inverses AS (
    FROM harvested
    UNION ALL (
        SELECT o, 'http://kb.example/prop/direct/subsidiary', s, 'uri', NULL, NULL
        FROM harvested
        WHERE p = 'http://kb.example/prop/direct/parent' AND o_kind = 'uri'
        EXCEPT FROM harvested
    )
),
pool AS (
    FROM with_inverses
    UNION ALL (
        SELECT link.s, link.p || '_label', named.o, named.o_kind, named.o_datatype, named.o_lang
        FROM (SELECT DISTINCT * FROM with_inverses) link
        JOIN (SELECT DISTINCT * FROM with_inverses) named ON named.s = link.o
        WHERE link.o_kind = 'uri'
          AND link.p IN ('http://kb.example/prop/direct/country',
                         'http://kb.example/prop/direct/headquarters',
                         'http://kb.example/prop/direct/subsidiary')
          AND named.p = 'http://std.example/rdfs#label' AND named.o_lang = 'en'
        EXCEPT FROM with_inverses
    )
),
typed AS (
    SELECT s, coalesce(min(o) FILTER (p = 'http://std.example/rdf#type' AND o_kind = 'uri'), 'none') AS doc_type
    FROM pool
    GROUP BY s
),
features AS (
    SELECT s, o, translate(coalesce(nullif(split_part(p, '://', 2), ''), p), './', '_:') AS feature_key
    FROM pool
    WHERE o_kind = 'literal' AND p <> 'http://linked.example/property/establishedDate'
)
SELECT s AS doc_uri, doc_type, feature_key, o AS feature_value, count(o) AS copies
FROM typed LEFT JOIN features USING (s)
GROUP BY ALL
