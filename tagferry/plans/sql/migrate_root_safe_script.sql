SELECT phase, hit_seq, step, col_pos, sub_step, if(kind = 'labels', 0, w.item_pos) AS item_pos,
       coalesce(
           any_value(alter_object) || ' SET TAGS ('
               || string_agg(k.literal || coalesce(' = ' || v.literal, ''), ',' ORDER BY w.item_pos)
               || ');',
           any_value(comment_object || v.literal) || ';'
       ) AS statement
FROM planned_writes w
JOIN search_hits USING (hit_seq)
JOIN safe_openings o ON o.address IS NOT DISTINCT FROM w.address
LEFT JOIN safe_literals k ON k.text = w.tag_key
LEFT JOIN safe_literals v ON v.text = w.value
WHERE starts_with(qualifiedName || '/', 'mssql://dw1.example/')
GROUP BY ALL
