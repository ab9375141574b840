-- Bigram postings of lower-cased whitespace words (length >= 2) for three field sets.
WITH f AS (
  SELECT 'name' AS field, event_id, event_name AS text FROM serving_events
  UNION ALL SELECT 'genres', event_id, genres_fulltext FROM serving_events
  UNION ALL SELECT 'all', event_id, event_name FROM serving_events
  UNION ALL SELECT 'all', event_id, genres_fulltext FROM serving_events
  UNION ALL SELECT 'all', event_id, artists_fulltext FROM serving_events
  UNION ALL SELECT 'all', event_id, search_tags FROM serving_events),
w AS (
  SELECT field, event_id, unnest(regexp_split_to_array(lower(text), '\s+')) AS word FROM f WHERE text IS NOT NULL),
g AS (
  SELECT field, event_id, substring(word, i, 2) AS gram
  FROM w, range(1, length(word)) AS t(i)
  WHERE length(word) >= 2)
SELECT field, gram, event_id, CAST(count(*) AS BIGINT) AS tf FROM g GROUP BY field, gram, event_id
