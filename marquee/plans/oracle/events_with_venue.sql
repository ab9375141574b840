-- Listings joined to their venue (every status).
SELECT l.event_id, l.uid, l.event_name, l.event_date, l.start_time, l.end_time, l.price_min, l.price_max,
       l.is_free, l.description, l.status, v.venue_id, v.venue_name, v.venue_slug, v.address AS venue_address,
       v.google_maps_url, l.created_at, l.published_at
FROM listings l JOIN venues v ON v.venue_id = l.venue_id
