SELECT s, p, o, o_kind, o_datatype, o_lang FROM member_solutions
