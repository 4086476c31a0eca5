WITH cells(subject, property, kind, cell) AS (
    SELECT 'nation/' || n_nationkey, unnest(['type', 'name']), unnest(['class', 'string']),
           unnest(['nation', n_name])
    FROM nation
    UNION ALL
    SELECT 'customer/' || c_custkey, unnest(['type', 'name', 'segment', 'nation', 'acctbal']),
           unnest(['class', 'string', 'string', 'link', 'decimal']),
           unnest(['customer', c_name, c_mktsegment, 'nation/' || c_nationkey, c_acctbal::VARCHAR])
    FROM customer
    UNION ALL
    SELECT 'order/' || o_orderkey, unnest(['type', 'customer', 'total.price']),
           unnest(['class', 'link', 'decimal']),
           unnest(['order', 'customer/' || o_custkey, o_totalprice::VARCHAR])
    FROM orders
    UNION ALL
    SELECT 'lineitem/' || l_orderkey || '-' || l_linenumber, unnest(['order', 'quantity', 'returnFlag']),
           unnest(['link', 'decimal', 'string']),
           unnest(['order/' || l_orderkey, l_quantity::VARCHAR, l_returnflag])
    FROM lineitem
)
SELECT 'http://kg.example.org/resource/' || subject AS s,
       if(kind = 'class', 'http://std.example/rdf#type', 'http://kg.example.org/property/' || property) AS p,
       CASE kind WHEN 'class' THEN 'http://kg.example.org/ontology/' || cell
                 WHEN 'link' THEN 'http://kg.example.org/resource/' || cell
                 WHEN 'decimal' THEN TRY_CAST(cell AS DECIMAL(38, 2))::VARCHAR
                 ELSE cell END AS o,
       if(kind IN ('class', 'link'), 'uri', 'literal') AS o_kind,
       if(o_kind = 'literal', 'http://std.example/xsd#' || kind, NULL) AS o_datatype
FROM cells
WHERE s IS NOT NULL AND o IS NOT NULL
