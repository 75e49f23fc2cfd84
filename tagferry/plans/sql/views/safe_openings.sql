-- How safe statements begin, for each planned address that can be quoted.
SELECT address,
       if(level = 'column',
          'ALTER TABLE ' || name || ' ALTER COLUMN ' || quoted[4],
          'ALTER ' || upper(level) || ' ' || name) AS alter_object,
       if(level = 'column',
          alter_object || ' COMMENT ',
          'COMMENT ON ' || upper(level) || ' ' || name || ' IS ') AS comment_object
FROM (
    SELECT DISTINCT address, level,
           [address.catalog_name, address.schema_name, address.table_name, address.column_name]
               AS parts,
           ['`' || replace(part, '`', '``') || '`' FOR part IN parts] AS quoted,
           concat_ws('.', quoted[1], quoted[2], quoted[3]) AS name
    FROM planned_writes
)
WHERE len([part FOR part IN parts IF contains(part, '${')]) = 0
