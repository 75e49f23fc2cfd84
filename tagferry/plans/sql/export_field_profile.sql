WITH entities AS (
    SELECT line_id, document -> '$.entities[0]' AS entity, entity ->> 'typeName' AS type_name
    FROM export_documents
    WHERE kind = 'entity' AND type_name IS NOT NULL
), keys AS (
    SELECT line_id, type_name, k.key AS field, k.type FROM entities, json_each(entity) k
    UNION ALL
    SELECT line_id, type_name, 'attributes.' || k.key, k.type
    FROM entities, json_each(entity -> '$.attributes') k
    WHERE k.key IS NOT NULL
)
SELECT type_name, field, count(DISTINCT line_id) FILTER (type != 'NULL') AS n_value,
       count(DISTINCT line_id) - n_value AS n_null,
       any_value(n_lines) - count(DISTINCT line_id) AS n_missing
FROM keys JOIN (SELECT type_name, count(*) AS n_lines FROM entities GROUP BY ALL) USING (type_name)
GROUP BY type_name, field
