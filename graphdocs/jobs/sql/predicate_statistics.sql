WITH triples AS (
    SELECT graph_name, s, p, o, o_kind, o_datatype, o_lang, count(*) AS copies
    FROM (
        SELECT 'entity_triples' AS graph_name, * FROM main_rows
        UNION ALL
        SELECT 'linked_triples', * FROM linked_rows
    )
    GROUP BY ALL
)
SELECT graph_name, p, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_triples,
       count(*) FILTER (o_kind = 'uri') AS n_uri,
       count(*) FILTER (o_kind = 'bnode') AS n_bnode,
       count(*) FILTER (o_kind = 'literal') AS n_literal,
       count(DISTINCT s) AS n_subjects, count(DISTINCT (o, o_kind, o_datatype, o_lang)) AS n_objects,
       count(DISTINCT o_lang) AS n_languages, max(of_subject) AS max_per_subject
FROM (SELECT *, count(*) OVER (PARTITION BY graph_name, p, s) AS of_subject FROM triples)
GROUP BY ALL
