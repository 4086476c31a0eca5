SELECT g.* FROM main_graph g JOIN companies USING (s)
