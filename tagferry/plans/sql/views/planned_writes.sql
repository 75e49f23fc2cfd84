-- Every write of every asset, with its place in the plan as one value.
WITH writes AS (
    SELECT h.hit_seq, level, col_pos, item_pos, 'labels' AS kind, label AS tag_key, NULL AS value
    FROM search_hits h JOIN reading_labels l ON l.guid = h.id AND l.read_as = h.entityType
    WHERE label IS NOT NULL AND level != 'column'
    UNION ALL
    SELECT hit_seq, level, col_pos, item_pos, 'endorsement', endorsement, NULL
    FROM asset_classifications
    WHERE endorsement IS NOT NULL
    UNION ALL
    SELECT hit_seq, level, col_pos, 0, 'classifications', 'classifications', summary
    FROM classification_summaries
    WHERE summary IS NOT NULL
    UNION ALL
    SELECT hit_seq, level, col_pos, 0, 'comment', NULL, description
    FROM assets
    WHERE level != 'column' OR description != ''
)
SELECT w.*, a.address,
       if(level = 'schema' AND kind IN ('comment', 'labels'), 0, 1) AS phase,
       CASE level
           WHEN 'catalog'
               THEN list_position(['labels', 'comment', 'endorsement', 'classifications'], kind)
           WHEN 'schema'
               THEN list_position(['endorsement', 'classifications', 'comment', 'labels'], kind)
           WHEN 'table'
               THEN list_position(['labels', 'endorsement', 'classifications', 'comment'], kind)
           ELSE if(kind = 'comment', 6, 5)
       END AS step,
       (level = 'column' AND kind = 'classifications')::INTEGER AS sub_step,
       [phase, hit_seq, step, col_pos, sub_step, item_pos] AS place
FROM writes w JOIN assets a USING (hit_seq, level, col_pos)
