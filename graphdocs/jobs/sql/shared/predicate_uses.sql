SELECT DISTINCT s, p FROM main_rows WHERE is_resolved
