-- The named ordinary classifications of the source objects.
SELECT *
FROM reading_classifications
WHERE read_as = own_type AND NOT is_endorsement AND type_name IS NOT NULL
