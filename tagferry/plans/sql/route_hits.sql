SELECT hit_seq, entityType AS entity_type,
       CASE
           WHEN level IS NOT NULL THEN 'routed'
           WHEN entityType = 'sql_view' THEN 'unsupported'
           ELSE 'dropped'
       END AS outcome,
       level
FROM search_hits
LEFT JOIN (
    VALUES ('azure_synapse_dedicated_sql_db', 'catalog'),
           ('azure_synapse_dedicated_sql_schema', 'schema'),
           ('azure_synapse_dedicated_sql_table', 'table')
) handlers(entityType, level) USING (entityType)
