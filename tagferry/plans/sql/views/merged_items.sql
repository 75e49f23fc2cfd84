-- Every tag and comment after the whole plan, beside what it was before.
SELECT coalesce(w.address, t.address) AS address, coalesce(w.tag_key, t.tag_key) AS tag_key,
       if(w.address IS NULL, t.value, w.value) AS value, t.value AS old_value,
       t.address IS NOT NULL AS existed, w.hit_seq AS last_hit_seq, coalesce(w.n, 0) AS n_writes
FROM (
    SELECT *, count(*) OVER (PARTITION BY address, tag_key) AS n
    FROM planned_writes
    QUALIFY row_number() OVER (PARTITION BY address, tag_key ORDER BY place DESC) = 1
) w
FULL JOIN target_items t
    ON t.address IS NOT DISTINCT FROM w.address AND t.tag_key IS NOT DISTINCT FROM w.tag_key
