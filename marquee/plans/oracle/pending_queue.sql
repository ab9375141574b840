-- The 50 newest pending listings that have a venue.
SELECT CAST(row_number() OVER (ORDER BY l.created_at DESC, l.event_id DESC) AS INTEGER) AS rank,
       l.event_id, l.event_name, l.event_date, l.start_time, v.venue_name, l.source_type, l.created_at, l.status
FROM listings l JOIN venues v ON v.venue_id = l.venue_id
WHERE l.status = 'pending'
ORDER BY l.created_at DESC, l.event_id DESC
LIMIT 50
