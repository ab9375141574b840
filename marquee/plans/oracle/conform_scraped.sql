-- Typed listing fields of every object record of every payload array, with the names of the
-- present, non-null fields that failed to convert.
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
         json_type(e, '$.is_free') AS t_free, json_extract_string(e, '$.is_free') AS s_free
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
              WHEN t_free = 'BOOLEAN' THEN s_free = 'true' END AS is_free
  FROM members)
SELECT source_id, CAST(position AS INTEGER) AS position, venue_id, event_date,
       json_extract_string(e, '$.event_name') AS event_name, start_time, end_time, price_min, price_max, is_free,
       json_extract_string(e, '$.description') AS description,
       CASE WHEN json_type(e, '$.age_restriction') IS NULL THEN 'all_ages'
            ELSE json_extract_string(e, '$.age_restriction') END AS age_restriction,
       json_extract_string(e, '$.ticket_url') AS ticket_url,
       'scraper' AS source_type,
       list_filter([
         CASE WHEN t_venue <> 'NULL' AND venue_id IS NULL THEN 'venue_id' END,
         CASE WHEN t_date <> 'NULL' AND event_date IS NULL THEN 'event_date' END,
         CASE WHEN t_start <> 'NULL' AND start_time IS NULL THEN 'start_time' END,
         CASE WHEN t_end <> 'NULL' AND end_time IS NULL THEN 'end_time' END,
         CASE WHEN t_pmin <> 'NULL' AND price_min IS NULL THEN 'price_min' END,
         CASE WHEN t_pmax <> 'NULL' AND price_max IS NULL THEN 'price_max' END,
         CASE WHEN t_free <> 'NULL' AND is_free IS NULL THEN 'is_free' END], lambda x: x IS NOT NULL) AS cast_errors
FROM typed
