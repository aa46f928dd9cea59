-- Successes and errors among the newest 100 distinct request rows; no row when there are none (DuckDB).
WITH top AS (
    SELECT id, timestamp, request_type, status, error_message
    FROM requests
    GROUP BY id, timestamp, request_type, status, error_message
    ORDER BY timestamp DESC NULLS FIRST, id DESC
    LIMIT 100
)
SELECT CAST(COUNT(*) FILTER (WHERE status = 'success') AS BIGINT) AS success_count,
       CAST(COUNT(*) FILTER (WHERE status = 'error') AS BIGINT) AS error_count
FROM top
HAVING COUNT(*) > 0
