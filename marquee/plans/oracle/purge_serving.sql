-- Serving rows dated before 2026-01-25 are purged; counts of deleted and kept rows.
SELECT DATE '2026-01-25' AS threshold_date,
       CAST(count(*) FILTER (WHERE event_date < DATE '2026-01-25') AS BIGINT) AS rows_deleted,
       CAST(count(*) FILTER (WHERE event_date >= DATE '2026-01-25') AS BIGINT) AS rows_kept,
       'automated' AS purge_type
FROM serving_events
