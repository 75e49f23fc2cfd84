-- The distinct raw lines, with their JSON object unless they are corrupt.
SELECT *, if(regexp_matches(body, '^\s*\{'), try_cast(body AS JSON), NULL) AS document
FROM (SELECT DISTINCT * FROM export_lines)
