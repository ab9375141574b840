-- Genre links of pending listings dated in February 2026, with genre names.
SELECT lg.event_id, lg.genre_id, g.genre_name, lg.is_primary
FROM listing_genres lg JOIN genres g ON g.genre_id = lg.genre_id
WHERE lg.event_id IN (SELECT event_id FROM listings WHERE status = 'pending'
                      AND event_date BETWEEN DATE '2026-02-01' AND DATE '2026-02-28')
