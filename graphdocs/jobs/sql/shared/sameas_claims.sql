SELECT * FROM linked_graph WHERE p = 'http://std.example/owl#sameAs' AND starts_with(o, 'http://kb.example/')
