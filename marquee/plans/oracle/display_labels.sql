-- Printable labels of every serving row: 'Tue, Feb 10 2026 @ 8:00 PM', 'FREE ENTRY' or
-- 'SGD $20 - $30' (whole numbers, thousands separators), and the venue or 'TBA'.
WITH rows AS (
  SELECT event_id, event_date, start_time, is_free, venue_name, coalesce(price_min, 0) AS low, price_max AS high,
         try_strptime('1970-01-01 ' || start_time, '%Y-%m-%d %H:%M:%S') AS clock
  FROM serving_events)
SELECT event_id,
       CASE WHEN start_time IS NOT NULL AND start_time <> '' AND clock IS NOT NULL
              THEN strftime(event_date, '%a, %b %-d %Y') || ' @ ' || strftime(clock, '%-I:%M %p')
            ELSE strftime(event_date, '%a, %b %-d %Y') END AS date_label,
       CASE WHEN is_free THEN 'FREE ENTRY'
            WHEN high IS NOT NULL AND high <> 0 AND high > low
              THEN 'SGD $' || format('{:,}', CAST(round(low) AS BIGINT)) || ' - $'
                   || format('{:,}', CAST(round(high) AS BIGINT))
            ELSE 'SGD $' || format('{:,}', CAST(round(low) AS BIGINT)) END AS price_label,
       coalesce(venue_name, 'TBA') AS venue_label
FROM rows
