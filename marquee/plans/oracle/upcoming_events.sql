-- The first 50 serving events dated 2026-02-01 to 2026-02-08, by date, start time (NULL first), id.
SELECT CAST(row_number() OVER (ORDER BY event_date, start_time NULLS FIRST, event_id) AS INTEGER) AS rank,
       event_id, event_name, venue_name, venue_slug, event_date, start_time, genres_concat,
       price_min, price_max, is_free, image_url, ticket_url
FROM serving_events
WHERE event_date BETWEEN DATE '2026-02-01' AND DATE '2026-02-08'
ORDER BY event_date, start_time NULLS FIRST, event_id
LIMIT 50
