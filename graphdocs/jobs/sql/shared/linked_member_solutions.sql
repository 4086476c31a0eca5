SELECT g.* REPLACE (claim.o AS s)
FROM organisations org
JOIN sameas_claims claim ON claim.s = org.s
JOIN linked_graph g ON g.s = org.s
