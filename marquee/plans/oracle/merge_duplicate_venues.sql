-- The listing store once venues of one name are united in the one with the lowest id, and listings
-- that thereby share a key in the published one or the lowest id.
WITH kept_venues AS (
  SELECT venue_id, min(venue_id) OVER (PARTITION BY strip_accents(lower(trim(venue_name, ' ')))) AS kept_id FROM venues
), moved AS (
  SELECT l.event_id, l.event_date, l.status, coalesce(k.kept_id, l.venue_id) AS venue_id,
         CASE WHEN k.kept_id <> l.venue_id THEN md5(k.kept_id || strftime(l.event_date, '%Y-%m-%d') || coalesce(l.start_time, '00:00:00')) ELSE l.uid END AS uid
  FROM listings l LEFT JOIN kept_venues k USING (venue_id)
), grouped AS (
  SELECT *, first_value(event_id) OVER (PARTITION BY uid ORDER BY status <> 'published', event_id) AS kept_event,
         count(*) OVER (PARTITION BY uid) - 1 AS absorbed_count
  FROM moved
)
SELECT event_id, uid, venue_id, event_date, status, absorbed_count,
       (SELECT count(DISTINCT genre_id) FROM listing_genres b JOIN grouped o USING (event_id) WHERE o.kept_event = g.event_id) AS genre_count,
       (SELECT count(DISTINCT artist_id) FROM listing_artists b JOIN grouped o USING (event_id) WHERE o.kept_event = g.event_id) AS artist_count
FROM grouped g WHERE event_id = kept_event
