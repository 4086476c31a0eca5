SELECT doc_uri, doc_type, stored_at,
       CASE WHEN doc_uri IN (SELECT s FROM main_rows WHERE is_resolved) THEN 'kept_entity'
            WHEN doc_uri IN (SELECT o FROM linked_triples WHERE p = 'http://std.example/owl#sameAs')
                THEN 'kept_enrichment'
            ELSE 'purged' END AS outcome
FROM stored_documents
