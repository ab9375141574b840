-- Column and CHECK-constraint violations of every element of every payload array, in rule
-- order; a non-object element breaks only the object rule, and a NULL operand passes a comparison.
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
  FROM elements),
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
  FROM members),
conformed AS (
  SELECT source_id, position, json_type(e) = 'OBJECT' AS is_object, venue_id, event_date,
         json_extract_string(e, '$.event_name') AS event_name, start_time, end_time, price_min, price_max,
         is_free,
         CASE WHEN json_type(e, '$.age_restriction') IS NULL THEN 'all_ages'
              ELSE json_extract_string(e, '$.age_restriction') END AS age_restriction,
         (t_venue <> 'NULL' AND venue_id IS NULL) OR (t_date <> 'NULL' AND event_date IS NULL)
           OR (t_start <> 'NULL' AND start_time IS NULL) OR (t_end <> 'NULL' AND end_time IS NULL)
           OR (t_pmin <> 'NULL' AND price_min IS NULL) OR (t_pmax <> 'NULL' AND price_max IS NULL)
           OR (t_free <> 'NULL' AND is_free IS NULL) AS bad_value
  FROM typed),
checked AS (
  SELECT source_id, position,
         CASE WHEN NOT is_object THEN ['not_object']
              ELSE list_filter([
                CASE WHEN venue_id IS NULL THEN 'venue_id_null' END,
                CASE WHEN event_date IS NULL THEN 'event_date_null' END,
                CASE WHEN event_name IS NULL THEN 'event_name_null' END,
                CASE WHEN length(event_name) > 500 THEN 'event_name_too_long' END,
                CASE WHEN coalesce(bad_value, false) THEN 'bad_value' END,
                CASE WHEN price_min < 0 OR price_max < 0 THEN 'negative_price' END,
                CASE WHEN age_restriction NOT IN ('all_ages', '18+', '21+', '25+') THEN 'age_invalid' END,
                CASE WHEN is_free IS NULL THEN 'is_free_null' END,
                CASE WHEN end_time < start_time THEN 'end_before_start' END,
                CASE WHEN price_max < price_min THEN 'max_below_min' END,
                CASE WHEN is_free AND (price_min IS NOT NULL OR price_max IS NOT NULL) THEN 'free_with_price' END],
                lambda x: x IS NOT NULL) END AS violations
  FROM conformed)
SELECT source_id, CAST(position AS INTEGER) AS position, len(violations) = 0 AS is_valid, violations
FROM checked
