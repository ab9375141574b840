-- Broken references of listings and both bridges.
SELECT DISTINCT * FROM (
  SELECT 'listings' AS child, event_id, 'venue' AS missing, venue_id AS ref_id FROM listings
  WHERE venue_id NOT IN (SELECT venue_id FROM venues) OR venue_id IS NULL
  UNION ALL
  SELECT 'listing_genres', event_id, 'event', event_id FROM listing_genres
  WHERE event_id NOT IN (SELECT event_id FROM listings)
  UNION ALL
  SELECT 'listing_genres', event_id, 'genre', CAST(genre_id AS BIGINT) FROM listing_genres
  WHERE genre_id NOT IN (SELECT genre_id FROM genres)
  UNION ALL
  SELECT 'listing_artists', event_id, 'event', event_id FROM listing_artists
  WHERE event_id NOT IN (SELECT event_id FROM listings)
  UNION ALL
  SELECT 'listing_artists', event_id, 'artist', artist_id FROM listing_artists
  WHERE artist_id NOT IN (SELECT artist_id FROM artists))
