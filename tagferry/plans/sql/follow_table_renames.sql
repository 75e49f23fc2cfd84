WITH source_tables AS (
    SELECT guid, address FROM source_objects WHERE level = 'table'
), former AS (
    SELECT guid, fetched_at, dump_seq, string_split(entity.attributes.qualifiedName, '/') AS path,
           {'level': 'table', 'catalog_name': path[-3], 'schema_name': path[-2],
            'table_name': entity.attributes.name, 'column_name': NULL::TEXT} AS old
    FROM fetches ANTI JOIN current_dumps USING (dump_seq)
    WHERE entity.typeName = 'azure_synapse_dedicated_sql_table'
      AND len(path) >= 3 AND entity.attributes.name IS NOT NULL
), renamed AS (
    SELECT guid, address, old,
           [address.catalog_name, address.schema_name, address.table_name,
            old.catalog_name, old.schema_name, old.table_name] AS names,
           ['`' || replace(name, '`', '``') || '`' FOR name IN names] AS quoted
    FROM source_tables s
    JOIN former USING (guid)
    ANTI JOIN target_addresses t ON t.address IS NOT DISTINCT FROM s.address
    SEMI JOIN target_addresses u ON u.address IS NOT DISTINCT FROM old
    QUALIFY row_number() OVER (PARTITION BY guid ORDER BY fetched_at DESC, dump_seq DESC) = 1
)
SELECT guid, names[1] AS catalog_name, names[2] AS schema_name, names[3] AS table_name,
       names[4] AS old_catalog, names[5] AS old_schema, names[6] AS old_table, status,
       if(status = 'ready', format(
           'ALTER TABLE {} RENAME TO {};',
           array_to_string(quoted[4:6], '.'), array_to_string(quoted[1:3], '.')
       ), NULL) AS statement
FROM (
    SELECT *,
           CASE
               WHEN EXISTS (FROM source_tables s WHERE s.address IS NOT DISTINCT FROM old)
                   THEN 'in_use'
               WHEN count(*) OVER (PARTITION BY old) + count(*) OVER (PARTITION BY address) > 2
                   THEN 'ambiguous'
               WHEN names[1:2] != names[4:5] THEN 'other_schema'
               WHEN list_contains(names, '') OR contains(array_to_string(names, '.'), '${')
                   THEN 'unsafe_text'
               ELSE 'ready'
           END AS status
    FROM renamed
)
