-- Every listing with its known genre names sorted by lower-case name then id.
SELECT l.event_id, l.event_name, l.event_date, l.status,
       (SELECT string_agg(g.genre_name, ', ' ORDER BY lower(g.genre_name), g.genre_id)
        FROM listing_genres lg JOIN genres g ON g.genre_id = lg.genre_id
        WHERE lg.event_id = l.event_id) AS genres
FROM listings l
