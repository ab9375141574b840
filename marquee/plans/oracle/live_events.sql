-- Serving rows dated on or after 2026-01-25 (seven days before 2026-02-01).
SELECT * FROM serving_events WHERE event_date >= DATE '2026-01-25'
