SELECT DISTINCT chief.s AS company, chief.o AS person, seat.o AS place, seat.o_kind AS place_kind
FROM main_graph chief
JOIN main_graph birth ON birth.s = chief.o AND chief.o_kind <> 'literal'
JOIN main_graph seat ON seat.s = chief.s AND seat.o = birth.o AND seat.o_kind = birth.o_kind
    AND seat.o_datatype IS NOT DISTINCT FROM birth.o_datatype AND seat.o_lang IS NOT DISTINCT FROM birth.o_lang
WHERE chief.p = 'http://kb.example/prop/direct/chief'
  AND birth.p = 'http://kb.example/prop/direct/birthPlace'
  AND seat.p = 'http://kb.example/prop/direct/headquarters'
