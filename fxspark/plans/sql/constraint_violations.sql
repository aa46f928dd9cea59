-- Rows of the stored tables that break a declared column, key or reference rule (DuckDB).
SELECT DISTINCT table_name, id, rule FROM (
    SELECT 'requests' AS table_name, id, 'not_null_request_type' AS rule FROM requests WHERE request_type IS NULL
    UNION ALL SELECT 'requests', id, 'not_null_status' FROM requests WHERE status IS NULL
    UNION ALL SELECT 'requests', id, 'length_request_type' FROM requests WHERE length(request_type) > 50
    UNION ALL SELECT 'requests', id, 'length_status' FROM requests WHERE length(status) > 20
    UNION ALL SELECT 'requests', id, 'duplicate_id' FROM requests GROUP BY id HAVING COUNT(*) > 1
    UNION ALL SELECT 'responses', id, 'not_null_currency_code' FROM responses WHERE currency_code IS NULL
    UNION ALL SELECT 'responses', id, 'not_null_rate' FROM responses WHERE rate IS NULL
    UNION ALL SELECT 'responses', id, 'length_currency_code' FROM responses WHERE length(currency_code) > 3
    UNION ALL SELECT 'responses', id, 'range_rate' FROM responses WHERE abs(rate) >= 100000000
    UNION ALL SELECT 'responses', id, 'duplicate_id' FROM responses GROUP BY id HAVING COUNT(*) > 1
    UNION ALL SELECT 'responses', id, 'orphan_request_id' FROM responses
        WHERE request_id IS NOT NULL AND request_id NOT IN (SELECT id FROM requests)
)
