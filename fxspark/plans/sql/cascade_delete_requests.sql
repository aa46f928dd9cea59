-- The request log without the rows listed for purging (DuckDB).
SELECT * FROM requests WHERE id NOT IN (SELECT request_id FROM purge_requests WHERE request_id IS NOT NULL)
