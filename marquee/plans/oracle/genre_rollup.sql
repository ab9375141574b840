-- Per listing with known genres: count and names ordered by lower-case name then id.
SELECT lg.event_id, CAST(count(*) AS INTEGER) AS genre_count,
       string_agg(g.genre_name, ', ' ORDER BY lower(g.genre_name), g.genre_id) AS genres_concat,
       string_agg(g.genre_name, ' ' ORDER BY lower(g.genre_name), g.genre_id) AS genres_fulltext
FROM listing_genres lg JOIN genres g ON g.genre_id = lg.genre_id
GROUP BY lg.event_id
