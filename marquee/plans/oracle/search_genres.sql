-- Live rows (from 2026-01-25) whose lower-cased genre text contains 'techno' but not 'house', by relevance.
WITH live AS (SELECT *, lower(coalesce(genres_fulltext, '')) AS f FROM serving_events
              WHERE event_date >= DATE '2026-01-25'),
st AS (SELECT count(*) AS n, count(*) FILTER (WHERE contains(f, 'techno')) AS df FROM live),
s AS (
  SELECT l.*, round(CAST((length(f) - length(replace(f, 'techno', ''))) / 6 AS DOUBLE)
                    * pow(log10(st.n / st.df), 2), 6) AS score
  FROM live l, st
  WHERE contains(f, 'techno') AND NOT contains(f, 'house'))
SELECT CAST(row_number() OVER (ORDER BY score DESC, event_date, event_id) AS INTEGER) AS rank,
       event_id, event_name, event_date, genres_concat, score
FROM s ORDER BY score DESC, event_date, event_id LIMIT 20
