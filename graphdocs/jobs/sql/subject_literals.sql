SELECT s, p, o AS literal_value, o_datatype AS datatype, o_lang AS lang, count(o) AS copies
FROM (SELECT DISTINCT s, p FROM linked_rows WHERE is_resolved)
LEFT JOIN (FROM linked_rows WHERE is_value) USING (s, p)
GROUP BY ALL
