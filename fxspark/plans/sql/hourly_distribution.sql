-- Request rows, successes and errors per hour of day (DuckDB).
SELECT CAST(EXTRACT(HOUR FROM timestamp) AS INTEGER) AS hour_of_day,
       COUNT(*) AS request_count,
       CAST(COUNT(*) FILTER (WHERE status = 'success') AS BIGINT) AS successful_count,
       CAST(COUNT(*) FILTER (WHERE status = 'error') AS BIGINT) AS error_count
FROM requests

GROUP BY 1
ORDER BY 1 ASC NULLS LAST
