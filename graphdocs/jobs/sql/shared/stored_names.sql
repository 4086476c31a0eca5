SELECT *, CASE WHEN ends_with(feature_key, 'label') THEN 'labelsGroup'
            WHEN ends_with(feature_key, ':name') THEN 'namesGroup' END AS search_group,
       regexp_extract_all(lower(feature_value), '[\p{L}\p{M}\p{N}]+') AS tokens
FROM stored_values
WHERE search_group IS NOT NULL
