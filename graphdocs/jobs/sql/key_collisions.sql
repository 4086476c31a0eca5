WITH uses AS (
    SELECT DISTINCT s, p, feature_key, is_value FROM (FROM main_graph UNION ALL FROM linked_graph)
)
SELECT p, feature_key, split_part(p, '://', 2) = '' AS no_scheme,
       count(*) OVER (PARTITION BY feature_key) AS n_sharing,
       count(*) FILTER (is_value) AS n_subjects,
       count(*) FILTER (is_value AND n_used > 1) AS n_merged
FROM (SELECT *, count(*) FILTER (is_value) OVER (PARTITION BY s, feature_key) AS n_used FROM uses)
GROUP BY p, feature_key
