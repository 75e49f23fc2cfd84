-- read both_crawls as entity_dumps
WITH today AS (
    SELECT DISTINCT s.guid, c.entry.guid AS column_guid, s.catalog_name, s.schema_name,
           s.table_name, c.column_name
    FROM newest_source_tables s
    SEMI JOIN target_addresses t ON t.address IS NOT DISTINCT FROM s.address
    JOIN named_columns c USING (guid)
), former AS (
    SELECT guid, entry.guid AS column_guid, entry.attributes.name AS old_name, fetched_at, dump_seq
    FROM column_references
    JOIN fetches USING (guid, dump_seq)
    ANTI JOIN current_dumps USING (dump_seq)
    WHERE is_column
), held AS (
    SELECT catalog_name, schema_name, table_name, list(column_name) AS held_names
    FROM target_objects
    WHERE level = 'column'
    GROUP BY ALL
), renamed AS (
    SELECT today.*, old_name, held_names,
           [catalog_name, schema_name, table_name, old_name, column_name] AS names,
           ['`' || replace(name, '`', '``') || '`' FOR name IN names] AS quoted
    FROM today
    JOIN former USING (guid, column_guid)
    JOIN held USING (catalog_name, schema_name, table_name)
    WHERE old_name != column_name AND list_contains(held_names, old_name)
    QUALIFY row_number()
        OVER (PARTITION BY guid, column_guid ORDER BY fetched_at DESC, dump_seq DESC) = 1
)
SELECT * EXCLUDE (held_names, names, quoted),
       if(status = 'ready', format(
           'ALTER TABLE {} RENAME COLUMN {} TO {};',
           array_to_string(quoted[1:3], '.'), quoted[4], quoted[5]
       ), NULL) AS statement
FROM (
    SELECT *,
           CASE
               WHEN list_contains(held_names, column_name) THEN 'name_taken'
               WHEN EXISTS (FROM today t WHERE t.guid = r.guid AND t.column_name = r.old_name)
                   THEN 'in_use'
               WHEN count(*) OVER (PARTITION BY guid, old_name)
                  + count(*) OVER (PARTITION BY guid, column_name) > 2 THEN 'ambiguous'
               WHEN list_contains(names, '') OR contains(array_to_string(names, '.'), '${')
                   THEN 'unsafe_text'
               ELSE 'ready'
           END AS status
    FROM renamed r
)
