WITH seen AS (
    SELECT feature_key, o_datatype AS datatype,
           count(*) AS n_adds, min(changed_at) AS first_seen, max(changed_at) AS last_seen
    FROM edit_rows
    WHERE change_op = 'add' AND is_value AND p <> 'http://linked.example/property/establishedDate'
    GROUP BY ALL
)
SELECT feature_key, datatype,
       CASE WHEN EXISTS (FROM stored_definitions d WHERE d.feature_key = seen.feature_key
                                                     AND d.datatype = seen.datatype) THEN 'known'
            WHEN feature_key IN (SELECT feature_key FROM stored_definitions) THEN 'new_datatype'
            ELSE 'new_key' END AS novelty,
       n_adds, first_seen, last_seen
FROM seen
