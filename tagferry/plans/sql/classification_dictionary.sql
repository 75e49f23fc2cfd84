SELECT name, if(has_options, option_name, description) AS display_name, export_id, def_pos,
       count(*) OVER (PARTITION BY name) AS n_definitions
FROM load_type_definitions
WHERE name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY name ORDER BY export_id DESC, def_pos DESC) = 1
