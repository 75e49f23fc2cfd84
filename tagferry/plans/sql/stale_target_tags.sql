WITH migrated AS (
    SELECT address, bool_or(has_unknown) AS has_unknown
    FROM assets LEFT JOIN classification_summaries USING (hit_seq, level, col_pos)
    GROUP BY address
), folded AS (
    SELECT *,
           translate(tag_key, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
    FROM merged_items
    WHERE tag_key IS NOT NULL
), judged AS (
    SELECT f.*,
           CASE
               WHEN tag_key = 'classifications' AND has_unknown THEN 'withheld'
               WHEN max(n_writes) OVER (PARTITION BY f.address, lowered) > 0 THEN 'other_case'
               ELSE 'not_in_source'
           END AS reason
    FROM folded f JOIN migrated m ON m.address IS NOT DISTINCT FROM f.address
)
SELECT address.*, tag_key, value AS tag_value, reason FROM judged WHERE n_writes = 0
