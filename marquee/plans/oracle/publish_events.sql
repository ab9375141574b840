-- Approval of pending listings dated 2026-02-01 to 2026-03-02: refreshed or new serving rows.
WITH chosen AS (
  SELECT * FROM listings
  WHERE status = 'pending' AND event_date BETWEEN DATE '2026-02-01' AND DATE '2026-03-02'),
items AS (
  SELECT c.event_id, lower(t.item) AS key
  FROM chosen c, unnest(string_split(replace(c.genres_concat, ' ', ''), ',')) AS t(item)
  WHERE c.genres_concat IS NOT NULL AND t.item <> ''),
added AS (SELECT DISTINCT i.event_id, g.genre_id FROM items i JOIN genres g ON lower(g.genre_name) = i.key),
bridge AS (
  SELECT event_id, genre_id FROM listing_genres
  UNION ALL
  SELECT a.event_id, a.genre_id FROM added a
  WHERE NOT EXISTS (SELECT 1 FROM listing_genres lg WHERE lg.event_id = a.event_id AND lg.genre_id = a.genre_id)),
pub AS (SELECT * FROM chosen WHERE venue_id IN (SELECT venue_id FROM venues)),
gr AS (
  SELECT b.event_id, count(*) AS genre_count,
         string_agg(g.genre_name, ', ' ORDER BY lower(g.genre_name), g.genre_id) AS genres_concat,
         string_agg(g.genre_name, ' ' ORDER BY lower(g.genre_name), g.genre_id) AS genres_fulltext
  FROM bridge b JOIN genres g ON g.genre_id = b.genre_id GROUP BY b.event_id),
ar AS (
  SELECT la.event_id,
         string_agg(a.artist_name, ', ' ORDER BY la.performance_order NULLS FIRST, la.artist_id) AS artists_concat,
         string_agg(a.artist_name, ' ' ORDER BY la.performance_order NULLS FIRST, la.artist_id) AS artists_fulltext
  FROM listing_artists la JOIN artists a ON a.artist_id = la.artist_id GROUP BY la.event_id)
SELECT s.event_id, p.event_name, s.venue_name, s.venue_slug, s.genre_count, s.genres_concat, s.artists_concat,
       s.search_tags, s.published_at, TIMESTAMP '2026-02-01 12:00:00' AS updated_at
FROM serving_events s JOIN pub p ON p.event_id = s.event_id
UNION ALL
SELECT p.event_id, p.event_name, v.venue_name, v.venue_slug, CAST(coalesce(gr.genre_count, 0) AS INTEGER),
       gr.genres_concat, ar.artists_concat,
       concat_ws(' ', p.event_name, v.venue_name, gr.genres_fulltext, ar.artists_fulltext),
       TIMESTAMP '2026-02-01 12:00:00', TIMESTAMP '2026-02-01 12:00:00'
FROM pub p JOIN venues v ON v.venue_id = p.venue_id
LEFT JOIN gr ON gr.event_id = p.event_id LEFT JOIN ar ON ar.event_id = p.event_id
WHERE p.event_id NOT IN (SELECT event_id FROM serving_events)
