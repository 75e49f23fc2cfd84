WITH absent AS (
    SELECT address, count(*) AS n_statements, min(hit_seq) AS first_hit_seq
    FROM planned_changes c
    ANTI JOIN target_addresses t ON t.address IS NOT DISTINCT FROM c.address
    GROUP BY address
), lowered AS (
    SELECT address,
           [translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            FOR name IN [address.catalog_name, address.schema_name, address.table_name,
                         address.column_name]] AS names,
           bool_or(present) OVER (PARTITION BY address.level, names) AS other_case
    FROM (
        SELECT address, false AS present FROM absent
        UNION ALL
        SELECT address, true FROM target_addresses
    )
)
SELECT a.* EXCLUDE (address, n_statements, first_hit_seq),
       CASE
           WHEN c.level IS NULL THEN 'catalog'
           WHEN s.level IS NULL THEN 'schema'
           WHEN t.level IS NULL THEN 'table'
           ELSE 'column'
       END AS missing_level,
       other_case, n_statements, first_hit_seq
FROM (SELECT address.*, * FROM absent) a
JOIN lowered l ON l.address IS NOT DISTINCT FROM a.address
LEFT JOIN target_addresses c
    ON c.address IS NOT DISTINCT FROM ('catalog', a.catalog_name, NULL, NULL, NULL)
LEFT JOIN target_addresses s
    ON s.address IS NOT DISTINCT FROM ('schema', a.catalog_name, a.schema_name, NULL, NULL)
LEFT JOIN target_addresses t
    ON t.address IS NOT DISTINCT FROM ('table', a.catalog_name, a.schema_name, a.table_name, NULL)
