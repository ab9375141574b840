-- Of the 500 lowest pending event ids, those with a venue are published at 2026-02-01 12:00:00.
WITH batch AS (SELECT event_id, venue_id FROM listings WHERE status = 'pending' ORDER BY event_id LIMIT 500)
SELECT event_id, 'published' AS status, TIMESTAMP '2026-02-01 12:00:00' AS published_at, true AS in_serving
FROM batch WHERE venue_id IN (SELECT venue_id FROM venues)
