-- Serving events of venue 100001 on or after 2026-02-01, ranked by date then id.
SELECT CAST(row_number() OVER (ORDER BY event_date, event_id) AS INTEGER) AS rank,
       event_id, event_name, event_date, start_time, genres_concat, price_min
FROM serving_events
WHERE venue_id = 100001 AND event_date >= DATE '2026-02-01'
