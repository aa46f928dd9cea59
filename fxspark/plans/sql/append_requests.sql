-- The request log appended once, whatever the number of replays (DuckDB).
SELECT id, timestamp, request_type, status, error_message FROM requests
