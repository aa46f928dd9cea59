-- Trailing 24-hour and 7-day outcome counts before 2026-01-01 00:00:00 (DuckDB).
WITH base AS (
    SELECT * FROM requests 
), periods AS (
    SELECT 'Last 24 hours' AS period, TIMESTAMP '2025-12-31 00:00:00' AS since
    UNION ALL
    SELECT 'Last 7 days', TIMESTAMP '2025-12-25 00:00:00'
), counted AS (
    SELECT p.period,
           CAST(COUNT(b.id) AS BIGINT) AS total_requests,
           CAST(COUNT(b.id) FILTER (WHERE b.status = 'success') AS BIGINT) AS successful,
           CAST(COUNT(b.id) FILTER (WHERE b.status = 'error') AS BIGINT) AS failed
    FROM periods p
    LEFT JOIN base b ON b.timestamp >= p.since
    GROUP BY p.period
)
SELECT period, total_requests, successful, failed,
       CASE WHEN total_requests > 0 THEN
           CAST(CAST((successful * 20000 + total_requests) // (2 * total_requests) AS DECIMAL(18,0))
                * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(5,2))
       END AS success_rate
FROM counted
