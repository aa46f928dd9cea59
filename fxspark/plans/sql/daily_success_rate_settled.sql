-- Per day: request rows, successes, failures and success percentage, without pending rows (DuckDB).
SELECT date, total_requests, successful_requests, failed_requests,
       CAST(CAST((successful_requests * 20000 + total_requests) // (2 * total_requests) AS DECIMAL(18,0))
            * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(5,2)) AS success_rate_percent
FROM (
    SELECT CAST(timestamp AS DATE) AS date,
           COUNT(*) AS total_requests,
           CAST(COUNT(*) FILTER (WHERE status = 'success') AS BIGINT) AS successful_requests,
           CAST(COUNT(*) FILTER (WHERE status = 'error') AS BIGINT) AS failed_requests
    FROM requests
    WHERE status IS DISTINCT FROM 'pending'
    GROUP BY 1
)
ORDER BY date DESC NULLS FIRST
