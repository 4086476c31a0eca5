WITH offered AS (
    SELECT 'class_members' AS source_name, 100000 AS budget, s FROM member_solutions
    UNION ALL SELECT 'class_neighbours', 50000, s FROM neighbour_solutions
    UNION ALL SELECT 'sameas_rekey', 25000, s FROM linked_member_solutions
    UNION ALL SELECT 'sameas_neighbours', 20000, s FROM linked_neighbour_solutions
),
counted AS (
    SELECT source_name, s, count(*) AS n_solutions, count(*) FILTER (place <= budget) AS n_delivered
    FROM (SELECT *, row_number() OVER (PARTITION BY source_name ORDER BY s) AS place FROM offered)
    GROUP BY ALL
)
SELECT source_name, s, if(n_delivered = 0, 'dropped', 'cut') AS loss, n_solutions, n_delivered
FROM counted
WHERE n_delivered < n_solutions
