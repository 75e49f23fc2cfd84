-- Every key and value of the plan and the target, as a safe literal.
SELECT text,
       '''' || text.replace('\', '\\').replace('''', '\''').replace('${', '$\{')
                   .replace(chr(10), '\n').replace(chr(13), '\r') || '''' AS literal
FROM (
    SELECT unnest([tag_key, value]) AS text FROM planned_writes
    UNION
    SELECT unnest([tag_key, value]) FROM target_items
)
