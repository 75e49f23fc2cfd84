WITH setters AS (
    SELECT (level, catalog_name, schema_name, table_name, column_name, tag_key) AS item, set_by
    FROM target_tag_log
    QUALIFY row_number() OVER (PARTITION BY item ORDER BY set_at DESC, write_id DESC) = 1
), removable AS (
    SELECT s.*, literal,
           ['`' || replace(part, '`', '``') || '`'
            FOR part IN [catalog_name, schema_name, table_name, column_name]] AS quoted
    FROM stale_target_tags s
    JOIN setters ON item
        IS NOT DISTINCT FROM (level, catalog_name, schema_name, table_name, column_name, tag_key)
    JOIN safe_literals ON text = tag_key
    WHERE reason != 'withheld' AND set_by = 'migration'
      AND NOT contains(concat_ws('.', catalog_name, schema_name, table_name, column_name), '${')
)
SELECT level, catalog_name, schema_name, table_name, column_name, count(*) AS n_tags,
       concat(
           'ALTER ', if(level = 'column', 'TABLE', upper(level)), ' ',
           concat_ws('.', quoted[1], quoted[2], quoted[3]), ' ALTER COLUMN ' || quoted[4],
           ' UNSET TAGS (', string_agg(literal, ',' ORDER BY tag_key), ');'
       ) AS statement
FROM removable
GROUP BY level, catalog_name, schema_name, table_name, column_name, quoted
