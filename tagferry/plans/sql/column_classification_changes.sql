WITH steps AS (
    SELECT guid, dump_seq, fetched_at,
           lag(dump_seq) OVER (PARTITION BY guid ORDER BY fetched_at, dump_seq) AS previous_seq
    FROM fetches
    WHERE entity.typeName = 'azure_synapse_dedicated_sql_table'
), states AS (
    SELECT dump_seq, wanted AS column_guid, entry.attributes.name AS column_name,
           [c.typeName FOR c IN coalesce(entry.classifications, [])
            IF c.typeName != 'MICROSOFT.POWERBI.ENDORSEMENT'] AS types
    FROM column_references
    WHERE is_column
)
SELECT DISTINCT guid, s.dump_seq, fetched_at AS changed_at, later.column_guid, later.column_name,
       type_name, if(list_contains(later.types, type_name), 'added', 'removed') AS change
FROM steps s
JOIN states later ON later.dump_seq = s.dump_seq
JOIN states earlier ON earlier.dump_seq = previous_seq AND earlier.column_guid = later.column_guid,
     unnest(later.types || earlier.types) AS either(type_name)
WHERE list_contains(later.types, type_name) != list_contains(earlier.types, type_name)
