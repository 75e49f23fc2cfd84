-- The dumps of both crawls, with those of the second numbered after all of the first.
SELECT * REPLACE (dump_seq::HUGEINT AS dump_seq) FROM main.entity_dumps
UNION ALL BY NAME
SELECT * REPLACE (dump_seq + (1::HUGEINT << 64) AS dump_seq) FROM recrawl_dumps
