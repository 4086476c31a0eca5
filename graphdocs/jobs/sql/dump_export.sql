WITH graph AS (
    SELECT s, p, o, o_kind, o_datatype, o_lang, bool_or(s_kind = 'bnode') AS s_is_blank FROM linked_rows GROUP BY ALL
),
written AS (
    SELECT uri, '<' || array_to_string([
        if(c <> '' AND (unicode(c) <= 32 OR contains('<>"{}|^`\', c)), printf('\u%04X', unicode(c)), c)
        FOR c IN string_split(uri, '')
    ], '') || '>' AS term
    FROM (SELECT DISTINCT unnest([s, p, if(o_kind = 'uri', o, o_datatype)]) AS uri FROM graph)
)
SELECT if(s_is_blank, s, ws.term) || ' ' || wp.term || ' ' || CASE o_kind
    WHEN 'uri' THEN wo.term
    WHEN 'bnode' THEN o
    ELSE '"' || replace(replace(replace(replace(o, '\', '\\'), '"', '\"'), chr(10), '\n'), chr(13), '\r') || '"'
        || CASE WHEN o_lang IS NOT NULL THEN '@' || o_lang
                WHEN o_datatype = 'http://std.example/xsd#string' THEN ''
                ELSE '^^' || wo.term END
    END || ' .' AS line_text
FROM graph
JOIN written ws ON ws.uri = s
JOIN written wp ON wp.uri = p
LEFT JOIN written wo ON wo.uri = if(o_kind = 'uri', o, o_datatype)
