-- One row per solution that the company build keeps.
SELECT * FROM (FROM member_solutions UNION ALL FROM neighbour_solutions)
WHERE is_resolved AND NOT regexp_matches(lower(p), 'wdt-statement|wdt-reference')
UNION ALL
SELECT * FROM (FROM linked_member_solutions UNION ALL FROM linked_neighbour_solutions)
WHERE is_resolved
