-- Each request with the hits under its root, and whether it allows them and they have a handler.
SELECT r.*, h.*,
       coalesce(if(supported_types IS NULL,
                   contains(supported_text, entityType),
                   list_contains(supported_types, entityType)), false) AS allowed,
       regexp_full_match(entityType, 'azure_synapse_dedicated_sql_(db|schema|table)') AS handled
FROM run_requests r
JOIN search_hits h ON starts_with(h.qualifiedName || '/', r.root || '/')
