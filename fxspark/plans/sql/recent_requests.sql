-- The newest 100 distinct request rows with rate count and readable rate list (DuckDB).
WITH top AS (
    SELECT id, timestamp, request_type, status, error_message
    FROM requests
    GROUP BY id, timestamp, request_type, status, error_message
    ORDER BY timestamp DESC NULLS FIRST, id DESC
    LIMIT 100
)
SELECT t.id AS request_id, t.timestamp AS request_time, t.request_type, t.status, t.error_message,
       COUNT(res.id) AS currency_count,
       STRING_AGG(res.currency_code || ': ' || CAST(res.rate AS VARCHAR), ', ' ORDER BY res.id, res.currency_code || ': ' || CAST(res.rate AS VARCHAR)) AS currency_rates
FROM top t
JOIN requests r
  ON r.id = t.id AND r.timestamp IS NOT DISTINCT FROM t.timestamp
 AND r.request_type IS NOT DISTINCT FROM t.request_type AND r.status IS NOT DISTINCT FROM t.status
 AND r.error_message IS NOT DISTINCT FROM t.error_message
LEFT JOIN responses res ON r.id = res.request_id
GROUP BY t.id, t.timestamp, t.request_type, t.status, t.error_message
ORDER BY request_time DESC NULLS FIRST, request_id DESC
