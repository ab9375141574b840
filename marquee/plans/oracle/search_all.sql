-- Upcoming rows (from 2026-02-01) with 'lumen' and without 'techno' in name, genres, artists or tags.
WITH live AS (
  SELECT *, lower(coalesce(event_name, '')) AS f1, lower(coalesce(genres_fulltext, '')) AS f2,
         lower(coalesce(artists_fulltext, '')) AS f3, lower(coalesce(search_tags, '')) AS f4
  FROM serving_events WHERE event_date >= DATE '2026-01-25'),
st AS (SELECT count(*) AS n,
              count(*) FILTER (WHERE contains(f1, 'lumen') OR contains(f2, 'lumen') OR contains(f3, 'lumen')
                               OR contains(f4, 'lumen')) AS df FROM live),
s AS (
  SELECT l.*, round(CAST(((length(f1) - length(replace(f1, 'lumen', ''))) + (length(f2) - length(replace(f2, 'lumen', '')))
                     + (length(f3) - length(replace(f3, 'lumen', ''))) + (length(f4) - length(replace(f4, 'lumen', '')))) / 5
                    AS DOUBLE) * pow(log10(st.n / st.df), 2), 6) AS score
  FROM live l, st
  WHERE (contains(f1, 'lumen') OR contains(f2, 'lumen') OR contains(f3, 'lumen') OR contains(f4, 'lumen'))
    AND NOT (contains(f1, 'techno') OR contains(f2, 'techno') OR contains(f3, 'techno') OR contains(f4, 'techno'))
    AND event_date >= DATE '2026-02-01')
SELECT CAST(row_number() OVER (ORDER BY score DESC, event_date, event_id) AS INTEGER) AS rank,
       event_id, event_name, event_date, artists_concat, score
FROM s ORDER BY score DESC, event_date, event_id LIMIT 20
