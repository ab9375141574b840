-- Live events (from 2026-01-25) in genre 'techno' (any case) priced at most 30 or free; first 20 by date, id.
SELECT CAST(row_number() OVER (ORDER BY event_date, event_id) AS INTEGER) AS rank,
       event_id, event_name, venue_name, event_date, start_time, genres_concat, price_min, price_max, is_free,
       ticket_url
FROM serving_events
WHERE event_date >= DATE '2026-01-25'
  AND list_contains(list_transform(string_split(genres_concat, ', '), lambda x: lower(x)), 'techno')
  AND coalesce(price_min <= 30 OR is_free, false)
ORDER BY event_date, event_id
LIMIT 20
