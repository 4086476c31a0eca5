WITH of_linked AS (
    SELECT claim.o AS entity, g.p AS linked_predicate, list(DISTINCT g.o) AS linked_texts
    FROM sameas_claims claim JOIN linked_graph g ON g.s = claim.s AND g.is_value
    WHERE claim.o_kind = 'uri'
    GROUP BY ALL
),
of_main AS (SELECT s AS entity, p AS main_predicate, list(DISTINCT o) AS main_texts FROM main_graph WHERE is_value GROUP BY ALL),
pairs AS (
    SELECT linked_predicate, main_predicate, count(*) AS n_both,
           count(*) FILTER (list_has_any(linked_texts, main_texts)) AS n_agree
    FROM of_linked JOIN of_main USING (entity)
    GROUP BY ALL
)
SELECT *, n_agree / n_both AS confidence,
       CAST(row_number() OVER (PARTITION BY linked_predicate ORDER BY n_agree DESC, main_predicate) AS INTEGER) AS hit_rank,
       EXISTS (
           FROM ontology_triples
           WHERE p = 'http://std.example/owl#equivalentProperty'
             AND (s = linked_predicate AND o = main_predicate OR o = linked_predicate AND s = main_predicate)
       ) AS declared
FROM pairs
WHERE n_agree > 0
