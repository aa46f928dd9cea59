-- Quarantine list: (poll_id, problem) for polls whose timing or reply fields cannot be trusted (DuckDB).
SELECT DISTINCT poll_id, problem FROM (
    SELECT poll_id, 'missing_started_at' AS problem FROM polls WHERE started_at IS NULL
    UNION ALL SELECT poll_id, 'missing_finished_at' FROM polls WHERE finished_at IS NULL
    UNION ALL SELECT poll_id, 'finished_before_started' FROM polls WHERE finished_at < started_at
    UNION ALL SELECT poll_id, 'unknown_transport_error' FROM polls
        WHERE transport_error IS NOT NULL
          AND transport_error NOT IN ('no_api_key', 'timeout', 'connection', 'request', 'unexpected')
    UNION ALL SELECT poll_id, 'no_reply' FROM polls WHERE transport_error IS NULL AND http_status IS NULL
    UNION ALL SELECT poll_id, 'conflicting_reply' FROM polls WHERE transport_error IS NOT NULL AND http_status IS NOT NULL
)
