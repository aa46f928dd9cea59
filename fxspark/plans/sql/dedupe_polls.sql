-- One row per distinct poll with the number of times it landed (DuckDB).
SELECT poll_id, started_at, finished_at, transport_error, error_detail, http_status, http_reason, body,
       COUNT(*) AS landings
FROM polls
GROUP BY ALL
