WITH pairs AS (
    SELECT s AS linked_uri, o AS entity_uri, bool_or(o_kind = 'uri') AS is_link FROM sameas_claims GROUP BY ALL
),
linked_labels AS (
    SELECT s, list(lower(o)) AS texts FROM linked_graph
    WHERE p = 'http://std.example/rdfs#label' AND is_value GROUP BY s
),
main_labels AS (
    SELECT s, list(lower(o)) AS texts FROM main_graph
    WHERE p = 'http://std.example/rdfs#label' AND is_value GROUP BY s
)
SELECT pairs.*, entity_uri IN (SELECT s FROM entity_triples) AS target_known,
       count(*) OVER (PARTITION BY linked_uri) AS n_targets,
       count(*) OVER (PARTITION BY entity_uri) AS n_claimants,
       list_has_any(l.texts, m.texts) AS labels_agree
FROM pairs
LEFT JOIN linked_labels l ON l.s = linked_uri
LEFT JOIN main_labels m ON m.s = entity_uri
