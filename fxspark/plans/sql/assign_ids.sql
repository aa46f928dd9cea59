-- Each distinct poll's request ids, first rate id and row times; missing times take 2026-07-01 (DuckDB).
SELECT DISTINCT poll_id,
       2 * poll_id + 1 AS pending_id,
       2 * poll_id + 2 AS outcome_id,
       6 * poll_id + 1 AS first_rate_id,
       coalesce(started_at, TIMESTAMP '2026-07-01 00:00:00') AS pending_time,
       coalesce(finished_at, TIMESTAMP '2026-07-01 00:00:00') AS outcome_time
FROM polls
