-- Genre pairs named in listings' comma lists (spaces removed, case ignored) missing from the bridge.
WITH items AS (
  SELECT l.event_id, lower(t.item) AS key
  FROM listings l, unnest(string_split(replace(l.genres_concat, ' ', ''), ',')) AS t(item)
  WHERE l.genres_concat IS NOT NULL AND t.item <> '')
SELECT DISTINCT i.event_id, g.genre_id, false AS is_primary
FROM items i JOIN genres g ON lower(g.genre_name) = i.key
WHERE NOT EXISTS (SELECT 1 FROM listing_genres lg WHERE lg.event_id = i.event_id AND lg.genre_id = g.genre_id)
