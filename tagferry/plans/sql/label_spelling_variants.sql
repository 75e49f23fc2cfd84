SELECT *, (count(*) OVER spellings)::INTEGER AS n_spellings,
       first_value(label) OVER (spellings ORDER BY n_uses DESC, label) AS preferred
FROM (
    SELECT raw_text AS label,
           translate(tag_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS label_key,
           count(*) AS n_uses
    FROM normalize_tag_names
    WHERE origin = 'label' AND level != 'column' AND tag_name != ''
    GROUP BY ALL
)
WINDOW spellings AS (PARTITION BY label_key)
QUALIFY n_spellings > 1
