-- Three data-quality assertions over the listing store.
WITH c AS (
  SELECT 'null_required' AS check_name,
         count(*) FILTER (WHERE venue_id IS NULL OR event_date IS NULL OR event_name IS NULL) AS violations
  FROM listings
  UNION ALL
  SELECT 'published_in_past', count(*) FILTER (WHERE status = 'published' AND event_date < DATE '2026-02-01')
  FROM listings
  UNION ALL
  SELECT 'orphan_genre_links', count(*) FROM listing_genres lg
  WHERE NOT EXISTS (SELECT 1 FROM listings l WHERE l.event_id = lg.event_id))
SELECT check_name, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM c
