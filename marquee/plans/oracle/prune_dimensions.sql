-- Every retired dimension row, how many rows name it, and whether it can be deleted.
SELECT *, reference_count = 0 AS deleted FROM (
  SELECT 'venue' AS kind, venue_id AS dimension_id, venue_name AS name, (SELECT count(*) FROM listings l WHERE l.venue_id = v.venue_id) AS reference_count
  FROM venues v WHERE NOT is_active
  UNION ALL
  SELECT 'artist', artist_id, artist_name, (SELECT count(*) FROM listing_artists l WHERE l.artist_id = a.artist_id) FROM artists a WHERE NOT is_active
  UNION ALL
  SELECT 'genre', genre_id, genre_name, (SELECT count(*) FROM listing_genres l WHERE l.genre_id = g.genre_id) FROM genres g WHERE NOT is_active)
