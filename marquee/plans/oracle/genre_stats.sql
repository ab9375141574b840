-- Per genre, distinct serving events on or after 2026-02-01 linked to it.
SELECT g.genre_id, g.genre_name,
       CAST(count(DISTINCT s.event_id) AS BIGINT) AS upcoming_event_count,
       TIMESTAMP '2026-02-01 12:00:00' AS last_updated
FROM genres g
LEFT JOIN listing_genres lg ON lg.genre_id = g.genre_id
LEFT JOIN serving_events s ON s.event_id = lg.event_id AND s.event_date >= DATE '2026-02-01'
GROUP BY g.genre_id, g.genre_name
