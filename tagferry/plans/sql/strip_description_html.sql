SELECT guid, level, col_pos, description AS plain_text,
       coalesce(len(regexp_extract_all(raw_description, '<[^>]+>')), 0)::INTEGER AS n_tags,
       coalesce(length(raw_description) - length(description), 0)::INTEGER AS n_removed
FROM source_objects
