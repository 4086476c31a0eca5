WITH shaped AS (
    SELECT s, type_name, array_to_string(list_sort(list(DISTINCT p)), ' ') AS shape, count(*) AS n
    FROM main_graph JOIN main_types USING (s)
    WHERE is_resolved
    GROUP BY s, type_name
)
SELECT shape, count(*) AS n_subjects, CAST(sum(n) AS BIGINT) AS n_triples, min(s) AS example_subject,
       first(type_name ORDER BY of_type DESC, type_name) AS commonest_type
FROM (SELECT *, count(*) OVER (PARTITION BY shape, type_name) AS of_type FROM shaped)
GROUP BY shape
