-- Date span and count of serving rows on or after 2026-01-25, and days from 2026-02-01 to the earliest.
SELECT min(event_date) AS earliest_event, max(event_date) AS latest_event,
       CAST(count(*) AS BIGINT) AS total_events,
       CAST(min(event_date) - DATE '2026-02-01' AS INTEGER) AS days_from_as_of
FROM serving_events WHERE event_date >= DATE '2026-01-25'
