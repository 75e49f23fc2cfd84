WITH RECURSIVE parents AS (
    SELECT name, unnest(classificationDefs[def_pos + 1].superTypes) AS parent
    FROM classification_dictionary JOIN type_definitions USING (export_id)
), reach AS (
    SELECT DISTINCT type_name, type_name AS family, 0 AS distance FROM source_classes
    UNION
    SELECT type_name, parent, distance + 1
    FROM reach JOIN parents ON name = family
    -- No shortest path visits more names than there are.
    WHERE parent IS NOT NULL AND distance < (SELECT count(*) FROM classification_dictionary)
)
SELECT catalog_name, family, count(DISTINCT (guid, level, col_pos)) AS n_objects,
       count(DISTINCT (guid, level, col_pos)) FILTER (type_name = family) AS n_direct,
       min(distance) AS min_distance
FROM source_classes
JOIN (SELECT type_name, family, min(distance) AS distance FROM reach GROUP BY ALL) USING (type_name)
GROUP BY catalog_name, family
