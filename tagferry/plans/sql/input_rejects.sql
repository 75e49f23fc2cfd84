WITH checked AS (
    SELECT hit_seq, id, entityType, level, dump_seq,
           CASE
               WHEN d.guid IS NULL THEN 'missing_entity'
               WHEN level = 'table' AND entity.typeName IS DISTINCT FROM entityType THEN 'skipped'
               WHEN entity.attributes.name IS NULL THEN 'null_name'
               WHEN level = 'schema' AND entity.relationshipAttributes.db.displayText IS NULL
                   THEN 'null_name'
               WHEN level = 'table'
                   AND coalesce(entity.attributes.qualifiedName, '') NOT LIKE '%/%/%'
                   THEN 'bad_qualified_name'
           END AS fault
    FROM search_hits h
    JOIN route_hits USING (hit_seq)
    LEFT JOIN current_dumps d ON d.guid = h.id
    WHERE outcome = 'routed'
)
SELECT hit_seq, id, NULL::INTEGER AS col_pos, NULL::INTEGER AS item_pos, fault AS reason,
       NULL::TEXT AS detail
FROM checked
WHERE fault != 'skipped'
UNION ALL
SELECT hit_seq, id, col_pos::INTEGER, NULL, if(is_column, 'null_name', 'missing_column'), NULL
FROM checked JOIN column_references USING (dump_seq)
WHERE fault IS NULL AND level = 'table'
  AND (entry IS NULL OR (is_column AND entry.attributes.name IS NULL))
UNION ALL
SELECT hit_seq, id, NULL, item_pos, 'null_label', NULL
FROM search_hits h JOIN reading_labels l ON l.guid = h.id AND l.read_as = h.entityType
WHERE label IS NULL AND level != 'column'
UNION ALL
SELECT hit_seq, id, if(level = 'column', col_pos, NULL), item_pos,
       if(is_endorsement, 'null_endorsement', 'unknown_classification'),
       if(is_endorsement, NULL, type_name)
FROM search_hits JOIN asset_classifications USING (hit_seq)
WHERE endorsement IS NULL AND display_name IS NULL
