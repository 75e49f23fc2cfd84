-- The newest dump of each guid.
SELECT *
FROM fetches
QUALIFY row_number() OVER (PARTITION BY guid ORDER BY fetched_at DESC, dump_seq DESC) = 1
