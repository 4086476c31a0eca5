WITH newcomers AS (
    SELECT s, min(changed_at) AS joined_at
    FROM edit_rows
    WHERE change_op = 'add' AND p = 'http://kb.example/prop/direct/instanceOf'
      AND o = 'http://kb.example/class/Company' AND o_kind = 'uri' AND s NOT IN (FROM companies)
    GROUP BY s
)
SELECT s, joined_at, count(p) AS n_triples,
       min(o) FILTER (p = 'http://std.example/rdfs#label' AND is_value) AS label
FROM newcomers LEFT JOIN (SELECT DISTINCT * FROM linked_member_solutions WHERE is_resolved) USING (s)
GROUP BY ALL
