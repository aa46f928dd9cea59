-- The rate table appended once, whatever the number of replays (DuckDB).
SELECT id, request_id, currency_code, rate, timestamp FROM responses
