WITH typed AS (
    SELECT guid, col_pos, column_name,
           translate(column_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS folded_name,
           regexp_replace(lower(data_type), '\(([0-9]+|max)\)$', '') AS bare,
           try_cast(regexp_extract_all(data_type, '[0-9]+') AS INTEGER[]) AS sizes,
           CASE
               WHEN regexp_matches(data_type, '^(decimal|numeric)\(', 'i') THEN if(
                   regexp_full_match(data_type, '\w+\(\d\d?(, ?\d\d?)?\)')
                       AND sizes[1] BETWEEN greatest(sizes[2], 1) AND 38,
                   'decimal(' || array_to_string(sizes, ',') || ')', NULL)
               WHEN bare IN ('decimal', 'numeric') THEN 'decimal(38,18)'
               WHEN bare IN ('bigint', 'binary', 'boolean', 'date', 'double', 'int', 'smallint',
                             'string') THEN bare
               WHEN bare IN ('char', 'nchar', 'ntext', 'nvarchar', 'sysname', 'text', 'time',
                             'uniqueidentifier', 'varchar', 'xml') THEN 'string'
               WHEN bare IN ('image', 'rowversion', 'varbinary') THEN 'binary'
               WHEN bare IN ('datetime', 'datetime2', 'smalldatetime') THEN 'timestamp_ntz'
               ELSE MAP {
                   'bit': 'boolean', 'datetimeoffset': 'timestamp', 'float': 'double',
                   'integer': 'int', 'money': 'decimal(19,4)', 'real': 'float',
                   'smallmoney': 'decimal(10,4)', 'tinyint': 'smallint'
               }[bare]
           END AS created_type
    FROM map_column_types
    WHERE data_type IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY guid, folded_name ORDER BY col_pos) = 1
), lacking AS (
    SELECT s.catalog_name, s.schema_name, s.table_name, c.*
    FROM newest_source_tables s
    SEMI JOIN target_addresses t ON t.address IS NOT DISTINCT FROM s.address
    JOIN typed c USING (guid)
    ANTI JOIN target_objects o
        ON o.level = 'column' AND o.catalog_name = s.catalog_name
       AND o.schema_name = s.schema_name AND o.table_name = s.table_name
       AND translate(o.column_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
         = folded_name
)
SELECT catalog_name, schema_name, table_name, guid, count(*)::INTEGER AS n_columns,
       CASE
           WHEN bool_or(
               contains(concat_ws('.', catalog_name, schema_name, table_name, column_name), '${')
           ) THEN 'unsafe_text'
           WHEN count(created_type) < count(*) THEN 'unsupported_type'
           ELSE 'ready'
       END AS status,
       if(status = 'ready', format(
           'ALTER TABLE `{}`.`{}`.`{}` ADD COLUMNS ({});',
           replace(catalog_name, '`', '``'), replace(schema_name, '`', '``'),
           replace(table_name, '`', '``'),
           string_agg('`' || replace(column_name, '`', '``') || '` ' || created_type, ', '
                      ORDER BY col_pos)
       ), NULL) AS statement
FROM lacking
GROUP BY catalog_name, schema_name, table_name, guid
