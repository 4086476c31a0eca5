SELECT s, wanted_lang, o AS label, o_lang AS label_lang,
       CASE WHEN lower(o_lang) = wanted_lang THEN 0
            WHEN starts_with(lower(o_lang), wanted_lang || '-') THEN 1
            WHEN lower(o_lang) = 'en' OR starts_with(lower(o_lang), 'en-') THEN 2
            WHEN o_lang IS NULL THEN 3
            ELSE 4 END AS fallback_level
FROM (SELECT *, unnest(['en', 'de', 'pt']) AS wanted_lang FROM main_graph)
WHERE p = 'http://std.example/rdfs#label' AND is_value AND regexp_matches(o, '[^ \t\r\n]')
QUALIFY row_number() OVER (PARTITION BY s, wanted_lang ORDER BY fallback_level, o, o_lang) = 1
