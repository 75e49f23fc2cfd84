-- One table hit for each table that moved to another schema or catalog.
SELECT row_number() OVER (ORDER BY guid) AS hit_seq, guid AS id,
       'azure_synapse_dedicated_sql_table' AS entityType
FROM follow_table_renames
WHERE status = 'other_schema'
