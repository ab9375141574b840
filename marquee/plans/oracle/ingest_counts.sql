-- Per scraper run with valid records: the valid records, the first sightings of keys not yet in
-- the listing store (new listings), and the rest (updates).
WITH runs AS (
  SELECT id, json_extract(raw_payload, '$[*]') AS items
  FROM scrape_runs
  WHERE json_valid(raw_payload) AND json_type(raw_payload) = 'ARRAY'),
elements AS (
  SELECT id AS source_id, unnest(range(len(items))) AS position, unnest(items) AS e FROM runs),
members AS (
  SELECT source_id, position, e,
         json_type(e, '$.venue_id') AS t_venue, json_extract_string(e, '$.venue_id') AS s_venue,
         json_type(e, '$.event_date') AS t_date, json_extract_string(e, '$.event_date') AS s_date,
         json_type(e, '$.start_time') AS t_start, json_extract_string(e, '$.start_time') AS s_start,
         json_type(e, '$.end_time') AS t_end, json_extract_string(e, '$.end_time') AS s_end,
         json_type(e, '$.price_min') AS t_pmin, json_extract_string(e, '$.price_min') AS s_pmin,
         json_type(e, '$.price_max') AS t_pmax, json_extract_string(e, '$.price_max') AS s_pmax,
         json_type(e, '$.is_free') AS t_free, json_extract_string(e, '$.is_free') AS s_free,
         json_type(e, '$.genre_ids') AS t_genres, json_type(e, '$.artist_ids') AS t_artists
  FROM elements
  WHERE json_type(e) = 'OBJECT'),
typed AS (
  SELECT *,
         CASE WHEN t_venue IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(s_venue AS BIGINT)
              WHEN t_venue = 'VARCHAR' AND regexp_full_match(s_venue, '[0-9]+') THEN TRY_CAST(s_venue AS BIGINT)
         END AS venue_id,
         CASE WHEN t_date = 'VARCHAR' AND regexp_full_match(s_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(try_strptime(s_date, '%Y-%m-%d') AS DATE) END AS event_date,
         CASE WHEN t_start = 'VARCHAR' AND regexp_full_match(s_start, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                THEN s_start END AS start_time,
         CASE WHEN t_end = 'VARCHAR' AND regexp_full_match(s_end, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                THEN s_end END AS end_time,
         CASE WHEN t_pmin IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') THEN TRY_CAST(s_pmin AS DECIMAL(8, 2))
         END AS price_min,
         CASE WHEN t_pmax IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') THEN TRY_CAST(s_pmax AS DECIMAL(8, 2))
         END AS price_max,
         CASE WHEN t_free IS NULL THEN false
              WHEN t_free = 'BOOLEAN' THEN s_free = 'true' END AS is_free,
         json_extract_string(e, '$.event_name') AS event_name,
         json_extract_string(e, '$.description') AS description,
         CASE WHEN json_type(e, '$.age_restriction') IS NULL THEN 'all_ages'
              ELSE json_extract_string(e, '$.age_restriction') END AS age_restriction,
         json_extract_string(e, '$.ticket_url') AS ticket_url,
         CASE WHEN t_genres = 'ARRAY' THEN json_extract(e, '$.genre_ids[*]') END AS genre_items,
         CASE WHEN t_artists = 'ARRAY' THEN json_extract(e, '$.artist_ids[*]') END AS artist_items
  FROM members),
lists AS (
  SELECT *,
         list_transform(genre_items, lambda x: CASE WHEN json_type(x) IN ('BIGINT', 'UBIGINT')
                                                   THEN TRY_CAST(CAST(x AS VARCHAR) AS BIGINT) END) AS genre_ids,
         list_transform(artist_items, lambda x: CASE WHEN json_type(x) IN ('BIGINT', 'UBIGINT')
                                                    THEN TRY_CAST(CAST(x AS VARCHAR) AS BIGINT) END) AS artist_ids
  FROM typed),
bad_lists AS (
  SELECT source_id, position FROM (SELECT source_id, position, unnest(genre_ids) AS x FROM lists)
  WHERE x IS NULL OR x NOT IN (SELECT genre_id FROM genres)
  UNION
  SELECT source_id, position FROM (SELECT source_id, position, unnest(artist_ids) AS x FROM lists)
  WHERE x IS NULL OR x NOT IN (SELECT artist_id FROM artists)),
valid AS (
  SELECT l.*,
         md5(CAST(venue_id AS VARCHAR) || strftime(event_date, '%Y-%m-%d') || coalesce(start_time, '00:00:00'))
           AS uid
  FROM lists l
  WHERE venue_id IS NOT NULL AND event_date IS NOT NULL AND event_name IS NOT NULL
    AND length(event_name) <= 500
    AND NOT ((t_venue <> 'NULL' AND venue_id IS NULL) OR (t_date <> 'NULL' AND event_date IS NULL)
             OR (t_start <> 'NULL' AND start_time IS NULL) OR (t_end <> 'NULL' AND end_time IS NULL)
             OR (t_pmin <> 'NULL' AND price_min IS NULL) OR (t_pmax <> 'NULL' AND price_max IS NULL)
             OR (t_free <> 'NULL' AND is_free IS NULL))
    AND NOT coalesce(price_min < 0 OR price_max < 0, false)
    AND coalesce(age_restriction IN ('all_ages', '18+', '21+', '25+'), true)
    AND is_free IS NOT NULL
    AND NOT coalesce(end_time < start_time, false)
    AND NOT coalesce(price_max < price_min, false)
    AND NOT (is_free AND (price_min IS NOT NULL OR price_max IS NOT NULL))
    AND venue_id IN (SELECT venue_id FROM venues)
    AND (t_genres IS NULL OR t_genres = 'NULL' OR t_genres = 'ARRAY')
    AND (t_artists IS NULL OR t_artists = 'NULL' OR t_artists = 'ARRAY')
    AND coalesce(len(list_distinct(genre_ids)) = len(genre_ids), true)
    AND coalesce(len(list_distinct(artist_ids)) = len(artist_ids), true)
    AND (source_id, position) NOT IN (SELECT (source_id, position) FROM bad_lists)),
firsts AS (
  SELECT uid, source_id
  FROM (SELECT uid, source_id, row_number() OVER (PARTITION BY uid ORDER BY source_id, position) AS rn FROM valid)
  WHERE rn = 1 AND uid NOT IN (SELECT uid FROM listings)),
new_per_run AS (SELECT source_id, count(*) AS n FROM firsts GROUP BY source_id),
processed AS (SELECT source_id, count(*) AS n FROM valid GROUP BY source_id)
SELECT p.source_id AS run_id, CAST(p.n AS BIGINT) AS processed, CAST(coalesce(f.n, 0) AS BIGINT) AS new_count,
       CAST(p.n - coalesce(f.n, 0) AS BIGINT) AS updated_count
FROM processed p LEFT JOIN new_per_run f ON p.source_id = f.source_id
