SELECT * FROM attempts
WHERE solutions IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source_id, page_offset ORDER BY fetched_at DESC, fetch_id DESC) = 1
