-- The rate table without the rates of purged requests; unlinked rates stay (DuckDB).
SELECT * FROM responses
WHERE request_id IS NULL OR request_id NOT IN (SELECT request_id FROM purge_requests WHERE request_id IS NOT NULL)
