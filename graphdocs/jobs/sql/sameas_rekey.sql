SELECT s, p, o, o_kind, o_datatype, o_lang, count(*) AS n_solutions FROM linked_member_solutions GROUP BY ALL
