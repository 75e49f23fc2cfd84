-- The non-null labels of the source objects.
SELECT * FROM reading_labels WHERE read_as = own_type AND label IS NOT NULL
