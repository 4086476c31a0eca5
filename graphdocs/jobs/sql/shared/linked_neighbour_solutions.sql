SELECT g.* REPLACE (claim.o AS s)
FROM organisations org
JOIN linked_graph path ON path.s = org.s AND path.o_kind <> 'literal'
JOIN sameas_claims claim ON claim.s = path.o
JOIN linked_graph g ON g.s = path.o
