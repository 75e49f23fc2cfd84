SELECT phase, hit_seq, step, col_pos, sub_step, item_pos, level, kind,
       len([name FOR name IN [catalog_name, schema_name, table_name, column_name]
            IF NOT regexp_full_match(name, '[A-Za-z_][A-Za-z0-9_]*')]) > 0 AS bad_name,
       CASE
           WHEN kind = 'classifications' THEN false
           WHEN kind = 'comment' AND level IN ('schema', 'table') THEN contains(text, '"')
           ELSE contains(text, '''')
       END AS has_quote,
       contains(text, '\') AS has_backslash,
       contains(text, '${') AS has_variable,
       regexp_matches(text, '[\n\r]') AS has_line_break
FROM (SELECT *, if(kind IN ('labels', 'endorsement'), tag_key, value) AS text FROM change_plan)
WHERE bad_name OR has_quote OR has_backslash OR has_variable OR has_line_break
