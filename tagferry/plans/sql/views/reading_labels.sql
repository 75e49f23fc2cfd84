-- The labels of the readings, null ones included.
SELECT * EXCLUDE (labels, classifications),
       (generate_subscripts(labels, 1) - 1)::INTEGER AS item_pos, unnest(labels) AS label
FROM readings
