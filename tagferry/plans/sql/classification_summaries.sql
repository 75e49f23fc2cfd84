WITH ordinary AS (
    SELECT *,
           bool_or(display_name != '') OVER (PARTITION BY hit_seq, level, col_pos ORDER BY item_pos)
               AS started
    FROM asset_classifications
    WHERE NOT is_endorsement
)
SELECT hit_seq, level, col_pos, count(item_pos)::INTEGER AS n_ordinary,
       count(display_name) < count(item_pos) AS has_unknown,
       if(has_unknown, NULL,
          coalesce(string_agg(display_name, ', ' ORDER BY item_pos) FILTER (started), ''))
           AS summary
FROM assets LEFT JOIN ordinary USING (hit_seq, level, col_pos)
WHERE level != 'column' OR len(classifications) > 0
GROUP BY hit_seq, level, col_pos
