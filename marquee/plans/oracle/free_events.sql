-- The first 20 free serving events on or after 2026-02-01.
SELECT CAST(row_number() OVER (ORDER BY event_date, event_id) AS INTEGER) AS rank,
       event_id, event_name, venue_name, event_date, genres_concat
FROM serving_events
WHERE is_free AND event_date >= DATE '2026-02-01'
ORDER BY event_date, event_id
LIMIT 20
