SELECT address.*, if(tag_key IS NULL, 'comment', 'tag') AS kind, tag_key, value,
       place IS NOT NULL AS written
FROM (
    SELECT address, tag_key, value, place
    FROM planned_writes JOIN search_hits USING (hit_seq)
    WHERE starts_with(qualifiedName || '/', 'mssql://dw1.example/')
    UNION ALL
    SELECT *, NULL FROM target_items
)
QUALIFY row_number() OVER (PARTITION BY address, tag_key ORDER BY place DESC NULLS LAST) = 1
