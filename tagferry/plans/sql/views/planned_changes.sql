-- The writes as statements: all the labels of an asset make one.
SELECT phase, hit_seq, step, col_pos, sub_step, if(kind = 'labels', 0, w.item_pos) AS item_pos,
       level, address, kind, value, list(tag_key ORDER BY w.item_pos) AS tag_keys
FROM planned_writes w
GROUP BY ALL
