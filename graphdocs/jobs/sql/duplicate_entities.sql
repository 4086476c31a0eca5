WITH named AS (
    SELECT DISTINCT array_to_string(regexp_extract_all(lower(o), '[\p{L}\p{M}\p{N}]+'), ' ') AS name_key, s
    FROM main_graph
    WHERE p = 'http://std.example/rdfs#label' AND is_value AND lower(o_lang) = 'en'
),
countries AS (
    SELECT s, coalesce(min(o) FILTER (p = 'http://kb.example/prop/direct/country' AND o_kind = 'uri'), 'none') AS country
    FROM main_graph
    GROUP BY s
)
SELECT name_key, s, type_name, country, count(*) OVER alike AS group_size, min(s) OVER alike AS survivor
FROM named JOIN main_types USING (s) JOIN countries USING (s)
WHERE name_key <> ''
WINDOW alike AS (PARTITION BY name_key, type_name, country)
QUALIFY group_size > 1
