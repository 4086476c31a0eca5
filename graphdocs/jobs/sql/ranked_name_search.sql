WITH postings AS (
    SELECT doc_uri, doc_type, token, count(*) AS tf,
           sum(count(*)) OVER (PARTITION BY doc_uri) AS doc_length,
           count(*) OVER (PARTITION BY token) AS df
    FROM (
        SELECT doc_uri, doc_type, unnest(tokens) AS token
        FROM (SELECT DISTINCT doc_uri, doc_type, feature_value, tokens FROM stored_names)
    )
    GROUP BY doc_uri, doc_type, token
),
corpus AS (SELECT count(DISTINCT doc_uri) AS n, sum(tf) / count(DISTINCT doc_uri) AS mean FROM postings),
terms AS (
    SELECT lookup_id, wanted_type, len(tokens) AS n_tokens, unnest(tokens) AS token
    FROM (SELECT *, list_distinct(regexp_extract_all(lower(lookup_text), '[\p{L}\p{M}\p{N}]+')) AS tokens FROM name_lookups)
),
scored AS (
    SELECT lookup_id, doc_uri,
           sum(ln(1 + ((SELECT n FROM corpus) - df + 0.5) / (df + 0.5)) * 2.2 * tf
               / (tf + 1.2 * (0.25 + 0.75 * doc_length / (SELECT mean FROM corpus)))) AS score
    FROM terms JOIN postings USING (token)
    WHERE doc_type = coalesce(wanted_type, doc_type)
    GROUP BY lookup_id, doc_uri, n_tokens
    HAVING count(*) = n_tokens
)
SELECT lookup_id,
       CAST(row_number() OVER (PARTITION BY lookup_id ORDER BY round(score, 6) DESC, doc_uri) AS INTEGER)
           AS hit_rank,
       doc_uri, score
FROM scored
QUALIFY hit_rank <= 5
