WITH steps AS (
    SELECT w.address, w.tag_key, if(t.address IS NULL, 'remove', 'restore') AS action,
           t.value AS restore_value, min(hit_seq) AS first_hit_seq
    FROM planned_writes w
    LEFT JOIN target_items t
        ON t.address IS NOT DISTINCT FROM w.address AND t.tag_key IS NOT DISTINCT FROM w.tag_key
    WHERE t.address IS NULL OR t.value IS DISTINCT FROM w.value
    GROUP BY ALL
)
SELECT address.*, if(tag_key IS NULL, 'comment', 'tag') AS kind, * EXCLUDE (address) FROM steps
