SELECT s, p, o, o_kind, o_datatype, o_lang, count(*) AS n_solutions FROM neighbour_solutions GROUP BY ALL
