WITH cells AS (
    SELECT s,
           min(o) FILTER (p = 'http://std.example/rdfs#label' AND is_value AND o_lang = 'en') AS label,
           min(o) FILTER (p = 'http://kb.example/prop/direct/country' AND o_kind = 'uri') AS country,
           max(TRY_CAST(o AS BIGINT)) FILTER (
               p = 'http://kb.example/prop/direct/employees' AND is_value AND regexp_full_match(o, '[0-9]{1,18}')
           ) AS employees,
           min(TRY_CAST(o[:4] AS INTEGER)) FILTER (
               p = 'http://kb.example/prop/direct/founded' AND is_value AND regexp_matches(o, '^[0-9]{4}')
           ) AS founded_year,
           count(*) FILTER (p = 'http://kb.example/prop/direct/partner' AND o_kind = 'uri') AS n_partners
    FROM main_graph
    GROUP BY s
)
SELECT c.s, c.label, c.country, land.label AS country_label, c.employees, c.founded_year, c.n_partners
FROM cells c LEFT JOIN cells land ON land.s = c.country
WHERE c.s IN (FROM companies)
