SELECT g.*
FROM companies c
JOIN main_graph path ON path.s = c.s AND path.o_kind <> 'literal'
JOIN main_graph g ON g.s = path.o
