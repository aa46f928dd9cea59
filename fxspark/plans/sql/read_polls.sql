-- Landed poll records as they are (DuckDB).
SELECT poll_id, started_at, finished_at, transport_error, error_detail, http_status, http_reason, body FROM polls
