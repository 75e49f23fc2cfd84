SELECT hit_seq, dump_seq, id, epoch_us(fetched_at) - epoch_us(found_at) AS lag_micros
FROM search_hits
JOIN route_hits USING (hit_seq)
JOIN fetches ON guid = id AND fetched_at BETWEEN found_at AND found_at + INTERVAL 1 HOUR
WHERE outcome = 'routed'
