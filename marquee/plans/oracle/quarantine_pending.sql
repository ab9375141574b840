-- Pending listings breaking a rule on 2026-02-01, with reason codes joined by '; '.
WITH r AS (
  SELECT l.event_id,
         list_filter([
           CASE WHEN l.event_date < DATE '2026-02-01' THEN 'past_date' END,
           CASE WHEN v.venue_id IS NULL THEN 'missing_venue' END,
           CASE WHEN l.end_time < l.start_time THEN 'end_before_start' END,
           CASE WHEN l.event_date > DATE '2026-08-01' THEN 'too_far_future' END,
           CASE WHEN l.is_free AND (l.price_min IS NOT NULL OR l.price_max IS NOT NULL) THEN 'free_with_price' END],
           lambda x: x IS NOT NULL) AS codes
  FROM listings l LEFT JOIN (SELECT DISTINCT venue_id FROM venues) v ON v.venue_id = l.venue_id
  WHERE l.status = 'pending')
SELECT event_id, 'quarantined' AS status, array_to_string(codes, '; ') AS rejection_reason,
       TIMESTAMP '2026-02-01 12:00:00' AS updated_at
FROM r WHERE len(codes) > 0
