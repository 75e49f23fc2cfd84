-- Every column reference of every table dump, with the entry that it finds in that dump.
SELECT *,
       coalesce(entry.typeName = 'azure_synapse_dedicated_sql_column' AND entry.guid = wanted,
                false) AS is_column
FROM (
    SELECT r.*, m.item.value AS entry
    FROM (
        SELECT guid, dump_seq,
               generate_subscripts(entity.relationshipAttributes.columns, 1) - 1 AS col_pos,
               unnest(entity.relationshipAttributes.columns).guid AS wanted
        FROM fetches
        WHERE entity.typeName = 'azure_synapse_dedicated_sql_table'
    ) r
    LEFT JOIN (SELECT dump_seq, unnest(map_entries(referredEntities)) AS item FROM fetches) m
        ON m.dump_seq = r.dump_seq AND m.item.key = r.wanted
)
