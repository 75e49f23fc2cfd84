-- The classifications of the readings, with the display names of the ordinary ones.
SELECT c.* EXCLUDE (item), item.typeName AS type_name,
       item.typeName IS NOT DISTINCT FROM 'MICROSOFT.POWERBI.ENDORSEMENT' AS is_endorsement,
       item.attributes.endorsement AS endorsement,
       if(is_endorsement, NULL, d.display_name) AS display_name
FROM (
    SELECT * EXCLUDE (labels, classifications),
           (generate_subscripts(classifications, 1) - 1)::INTEGER AS item_pos,
           unnest(classifications) AS item
    FROM readings
) c
LEFT JOIN classification_dictionary d ON d.name = c.item.typeName
