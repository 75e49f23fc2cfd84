-- The tags and comments of the objects of each moved table that can be created.
WITH ready AS (
    SELECT h.hit_seq, m.*, c.guid AS defining_guid
    FROM moved_hits h
    JOIN follow_table_renames m ON m.guid = h.id
    JOIN create_missing_tables c USING (catalog_name, schema_name, table_name)
    WHERE c.status = 'ready'
), parts AS (
    SELECT *, 'table' AS level, NULL AS column_name FROM ready
    UNION
    SELECT r.*, 'column', c.column_name
    FROM ready r JOIN map_column_types c ON c.guid = r.defining_guid AND c.data_type IS NOT NULL
), given AS (
    SELECT p.*, tag_key, value, [-1] AS place
    FROM parts p JOIN target_items t
        ON t.address IS NOT DISTINCT FROM (level, old_catalog, old_schema, old_table, column_name)
    UNION ALL
    SELECT p.*, tag_key, value, place
    FROM parts p JOIN planned_writes w
        ON w.hit_seq = p.hit_seq AND w.address.column_name IS NOT DISTINCT FROM p.column_name
)
SELECT guid, level, catalog_name, schema_name, table_name, column_name, tag_key, value
FROM given
QUALIFY row_number() OVER (PARTITION BY guid, column_name, tag_key ORDER BY place DESC) = 1
