WITH folded AS (
    SELECT guid, col_pos, catalog_name, schema_name, table_name, column_name,
           translate(column_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS name
    FROM source_objects
    WHERE level = 'column'
), copies AS (
    SELECT *, count(*) OVER (PARTITION BY names) AS n_copies,
           min(guid) OVER (PARTITION BY names) AS crowd
    FROM (SELECT guid, list_sort(list(DISTINCT name)) AS names FROM folded GROUP BY guid)
    QUALIFY n_copies > 1
), carried AS (
    SELECT guid, col_pos, type_name FROM source_classes WHERE level = 'column'
), winners AS (
    SELECT crowd, name, type_name, count(DISTINCT guid) AS n_agreeing
    FROM folded JOIN copies USING (guid) JOIN carried USING (guid, col_pos)
    GROUP BY crowd, name, type_name
    QUALIFY row_number() OVER (PARTITION BY crowd, name ORDER BY n_agreeing DESC, type_name) = 1
)
SELECT guid, col_pos, catalog_name, schema_name, table_name, column_name, type_name, n_agreeing,
       n_copies
FROM folded
ANTI JOIN carried USING (guid, col_pos)
JOIN copies USING (guid)
JOIN winners USING (crowd, name)
