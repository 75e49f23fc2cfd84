-- The columns with a name in the current dumps.
SELECT guid, col_pos::INTEGER AS col_pos, entry, entry.attributes.name AS column_name
FROM column_references
SEMI JOIN current_dumps USING (dump_seq)
WHERE is_column AND entry.attributes.name IS NOT NULL
