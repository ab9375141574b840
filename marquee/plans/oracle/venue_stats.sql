-- Per venue, serving events on or after 2026-02-01 and the latest such date.
SELECT v.venue_id, v.venue_name,
       CAST(count(s.event_id) AS BIGINT) AS upcoming_event_count,
       max(s.event_date) AS last_event_date,
       TIMESTAMP '2026-02-01 12:00:00' AS last_updated
FROM venues v
LEFT JOIN serving_events s ON s.venue_id = v.venue_id AND s.event_date >= DATE '2026-02-01'
GROUP BY v.venue_id, v.venue_name
