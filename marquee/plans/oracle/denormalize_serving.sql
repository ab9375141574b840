-- Serving rows of published listings with a venue, from the genre and lineup rollups.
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
SELECT l.event_id, l.uid, l.event_name, l.event_date, l.venue_id, v.venue_name, v.venue_slug,
       v.address AS venue_address, v.google_maps_url, l.start_time, l.price_min, l.is_free,
       CAST(coalesce(gr.genre_count, 0) AS INTEGER) AS genre_count, gr.genres_concat, gr.genres_fulltext,
       ar.artists_concat, ar.artists_fulltext,
       concat_ws(' ', l.event_name, v.venue_name, gr.genres_fulltext, ar.artists_fulltext) AS search_tags,
       l.published_at
FROM listings l JOIN venues v ON v.venue_id = l.venue_id
LEFT JOIN gr ON gr.event_id = l.event_id LEFT JOIN ar ON ar.event_id = l.event_id
WHERE l.status = 'published'
