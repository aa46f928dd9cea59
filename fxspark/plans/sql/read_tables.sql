-- Row counts of the two stored tables (DuckDB).
SELECT 'requests' AS table_name, COUNT(*) AS row_count FROM requests
UNION ALL
SELECT 'responses', COUNT(*) FROM responses
