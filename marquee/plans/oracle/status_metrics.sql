-- Listings per moderation status (zero when absent) and the serving table's row count.
SELECT s.metric, CAST(count(l.event_id) AS BIGINT) AS count
FROM (VALUES ('pending'), ('published'), ('rejected'), ('quarantined')) s(metric)
LEFT JOIN listings l ON l.status = s.metric
GROUP BY s.metric
UNION ALL
SELECT 'gold', CAST(count(*) AS BIGINT) FROM serving_events
