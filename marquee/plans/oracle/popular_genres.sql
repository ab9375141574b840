-- The ten genres with the most distinct serving events on or after 2026-02-01.
WITH counts AS (
  SELECT g.genre_id, g.genre_name, count(DISTINCT s.event_id) AS n
  FROM genres g
  JOIN listing_genres lg ON lg.genre_id = g.genre_id
  JOIN serving_events s ON s.event_id = lg.event_id AND s.event_date >= DATE '2026-02-01'
  GROUP BY g.genre_id, g.genre_name)
SELECT CAST(row_number() OVER (ORDER BY n DESC, genre_id) AS INTEGER) AS rank,
       genre_id, genre_name, CAST(n AS BIGINT) AS upcoming_event_count
FROM counts WHERE n > 0
ORDER BY n DESC, genre_id
LIMIT 10
