WITH RECURSIVE steps AS (
    SELECT s, min(o) AS o FROM main_graph
    WHERE p = 'http://kb.example/prop/direct/parent' AND o_kind = 'uri' AND s <> o
    GROUP BY s
),
owned(s, ultimate_parent, depth) AS (
    SELECT s, o, 1 FROM steps WHERE o NOT IN (SELECT s FROM steps)
    UNION ALL
    SELECT steps.s, ultimate_parent, depth + 1 FROM steps JOIN owned ON owned.s = steps.o
),
ended AS (SELECT *, count(*) OVER (PARTITION BY ultimate_parent) AS group_size FROM owned)
SELECT s, o AS direct_parent, ultimate_parent, depth, group_size, ultimate_parent IS NULL AS ends_in_ring
FROM steps LEFT JOIN ended USING (s)
