SELECT coalesce(name, u.type_name) AS type_name, display_name, count(guid) AS n_objects,
       count(*) FILTER (level = 'column') AS n_columns, count(DISTINCT catalog_name) AS n_catalogs,
       CASE
           WHEN name IS NULL THEN 'undefined'
           WHEN n_objects = 0 THEN 'unused'
           WHEN display_name IS NULL THEN 'no_display_name'
           ELSE 'ok'
       END AS status
FROM classification_dictionary
FULL JOIN (SELECT DISTINCT guid, level, col_pos, catalog_name, type_name FROM source_classes) u
    ON u.type_name = name
WHERE name IS DISTINCT FROM 'MICROSOFT.POWERBI.ENDORSEMENT'
GROUP BY name, u.type_name, display_name
