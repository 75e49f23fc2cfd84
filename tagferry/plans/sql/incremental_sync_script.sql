WITH changed AS (
    SELECT m.address, if(tag_key IS NULL, 'comment', 'tags') AS kind, count(*) AS n_changes,
           coalesce(
               any_value(alter_object) || ' SET TAGS ('
                   || string_agg(k.literal || coalesce(' = ' || v.literal, ''), ','
                                 ORDER BY tag_key)
                   || ');',
               any_value(comment_object || v.literal) || ';'
           ) AS statement
    FROM merged_items m
    JOIN safe_openings o ON o.address IS NOT DISTINCT FROM m.address
    LEFT JOIN safe_literals k ON k.text = m.tag_key
    LEFT JOIN safe_literals v ON v.text = m.value
    WHERE if(tag_key IS NULL,
             value != coalesce(old_value, ''),
             NOT existed OR value IS DISTINCT FROM old_value)
    GROUP BY ALL
)
SELECT address.*, kind, n_changes, statement FROM changed
