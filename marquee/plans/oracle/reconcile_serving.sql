-- Events on which the serving table and the rows due by the listing store (published, with a venue, dated
-- on or after 2026-01-25) differ in what visitors see.
WITH due AS (
  WITH gr AS (
    SELECT lg.event_id, count(*) AS genre_count,
           string_agg(g.genre_name, ', ' ORDER BY lower(g.genre_name), g.genre_id) AS genres_concat,
           string_agg(g.genre_name, ' ' ORDER BY lower(g.genre_name), g.genre_id) AS genres_fulltext
    FROM listing_genres lg JOIN genres g ON g.genre_id = lg.genre_id GROUP BY lg.event_id),
  ar AS (
    SELECT la.event_id,
           string_agg(a.artist_name, ', ' ORDER BY la.performance_order NULLS FIRST, la.artist_id) AS artists_concat,
           string_agg(a.artist_name, ' ' ORDER BY la.performance_order NULLS FIRST, la.artist_id) AS artists_fulltext
    FROM listing_artists la JOIN artists a ON a.artist_id = la.artist_id GROUP BY la.event_id)
  SELECT l.event_id, l.uid, l.event_name, l.event_date, v.venue_name, v.venue_slug,
         CAST(coalesce(gr.genre_count, 0) AS INTEGER) AS genre_count, gr.genres_concat, ar.artists_concat,
         concat_ws(' ', l.event_name, v.venue_name, gr.genres_fulltext, ar.artists_fulltext) AS search_tags,
         l.published_at
  FROM listings l JOIN venues v ON v.venue_id = l.venue_id
  LEFT JOIN gr ON gr.event_id = l.event_id LEFT JOIN ar ON ar.event_id = l.event_id
  WHERE l.status = 'published' AND l.event_date >= DATE '2026-01-25'),
compared AS (
  SELECT coalesce(s.event_id, d.event_id) AS event_id,
         CASE WHEN s.event_id IS NULL THEN 'missing' WHEN d.event_id IS NULL AND s.event_date < DATE '2026-01-25' THEN 'expired'
              WHEN d.event_id IS NULL THEN 'withdrawn' ELSE 'outdated' END AS issue,
         CASE WHEN s.event_id IS NULL OR d.event_id IS NULL THEN [] ELSE list_filter([
           CASE WHEN s.event_name IS DISTINCT FROM d.event_name THEN 'event_name' END,
           CASE WHEN s.event_date IS DISTINCT FROM d.event_date THEN 'event_date' END,
           CASE WHEN s.venue_name IS DISTINCT FROM d.venue_name THEN 'venue_name' END,
           CASE WHEN s.venue_slug IS DISTINCT FROM d.venue_slug THEN 'venue_slug' END,
           CASE WHEN s.genre_count IS DISTINCT FROM d.genre_count THEN 'genre_count' END,
           CASE WHEN s.genres_concat IS DISTINCT FROM d.genres_concat THEN 'genres_concat' END,
           CASE WHEN s.artists_concat IS DISTINCT FROM d.artists_concat THEN 'artists_concat' END], lambda x: x IS NOT NULL) END AS changed_columns
  FROM serving_events s FULL JOIN due d ON s.event_id = d.event_id)
SELECT * FROM compared WHERE issue <> 'outdated' OR len(changed_columns) > 0
