-- Audit of pending listings on 2026-02-01 gating a publish batch of 500 (no quarantine first).
WITH a AS (
  SELECT count(*) FILTER (WHERE l.event_date < DATE '2026-02-01') AS past,
         count(*) FILTER (WHERE v.venue_id IS NULL) AS missing
  FROM listings l LEFT JOIN (SELECT DISTINCT venue_id FROM venues) v ON v.venue_id = l.venue_id
  WHERE l.status = 'pending'),
batch AS (SELECT event_id, venue_id FROM listings WHERE status = 'pending' ORDER BY event_id LIMIT 500),
p AS (SELECT count(*) AS n FROM batch WHERE venue_id IN (SELECT venue_id FROM venues)),
anyp AS (SELECT count(*) AS n FROM listings WHERE status = 'pending')
SELECT CASE WHEN past + missing > 0 THEN 'failed' ELSE 'success' END AS status,
       CAST(past + missing AS BIGINT) AS error_count, CAST(0 AS BIGINT) AS quarantined_count,
       CAST(CASE WHEN past + missing > 0 THEN 0 ELSE p.n END AS BIGINT) AS published_count,
       CASE WHEN past + missing > 0 THEN 'Audit failed: ' ||
              (CASE WHEN past > 0 THEN past || ' events with past dates. ' ELSE '' END) ||
              (CASE WHEN missing > 0 THEN missing || ' events with missing venues. ' ELSE '' END)
            WHEN anyp.n = 0 THEN 'No pending events to publish'
            ELSE 'SUCCESS: Published ' || p.n || ' events' END AS message
FROM a, p, anyp
