WITH own AS (FROM member_solutions WHERE is_resolved),
added AS (FROM linked_member_solutions WHERE is_resolved),
marks AS (
    SELECT s, 'own' AS mark FROM own
    UNION ALL SELECT s, 'added' FROM added
    UNION ALL SELECT s, 'new' FROM (FROM added EXCEPT FROM own)
    UNION ALL SELECT s, 'new predicate' FROM (SELECT s, p FROM added EXCEPT SELECT s, p FROM own)
)
SELECT s,
       CASE WHEN NOT bool_or(mark = 'added') THEN 'entities'
            WHEN NOT bool_or(mark = 'own') THEN 'enrichments'
            ELSE 'both' END AS origin,
       count(*) FILTER (mark = 'own') AS n_entity,
       count(*) FILTER (mark = 'added') AS n_enrichment,
       count(*) FILTER (mark = 'new') AS n_new,
       count(*) FILTER (mark = 'new predicate') AS n_new_predicates
FROM marks
GROUP BY s
