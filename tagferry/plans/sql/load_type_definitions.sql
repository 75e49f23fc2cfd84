SELECT export_id, def_pos, d.name, d.description, d.options IS NOT NULL AS has_options,
       d.options.displayName AS option_name
FROM (
    SELECT export_id, (generate_subscripts(classificationDefs, 1) - 1)::INTEGER AS def_pos,
           unnest(classificationDefs) AS d
    FROM type_definitions
)
