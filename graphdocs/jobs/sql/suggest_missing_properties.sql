WITH rules AS (
    SELECT a.p, b.p AS suggested_p, count(*) / max(a.n) AS confidence
    FROM (SELECT *, count(*) OVER (PARTITION BY p) AS n FROM predicate_uses) a
    JOIN predicate_uses b ON b.s = a.s AND b.p <> a.p
    GROUP BY 1, 2
    HAVING count(*) >= 20 AND confidence >= 0.5
),
candidates AS (
    SELECT s, suggested_p, p AS because_of, confidence
    FROM predicate_uses u JOIN rules USING (p)
    WHERE NOT EXISTS (FROM predicate_uses has WHERE has.s = u.s AND has.p = suggested_p)
    QUALIFY row_number() OVER (PARTITION BY s, suggested_p ORDER BY confidence DESC, p) = 1
)
SELECT s, CAST(row_number() OVER (PARTITION BY s ORDER BY confidence DESC, suggested_p) AS INTEGER) AS hit_rank,
       suggested_p, because_of, confidence
FROM candidates
QUALIFY hit_rank <= 3
