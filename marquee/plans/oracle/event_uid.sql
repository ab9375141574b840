-- Listing key of every object record of every payload array whose venue id is a JSON integer or
-- digit text and whose date is real yyyy-MM-dd text; start time kept only as valid HH:mm:ss.
WITH runs AS (
  SELECT id, json_extract(raw_payload, '$[*]') AS items
  FROM scrape_runs
  WHERE json_valid(raw_payload) AND json_type(raw_payload) = 'ARRAY'),
elements AS (
  SELECT id AS source_id, unnest(range(len(items))) AS position, unnest(items) AS e FROM runs),
records AS (
  SELECT source_id, position,
         CASE WHEN json_type(e, '$.venue_id') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract(e, '$.venue_id') AS BIGINT)
              WHEN json_type(e, '$.venue_id') = 'VARCHAR'
                   AND regexp_full_match(json_extract_string(e, '$.venue_id'), '[0-9]+')
                THEN TRY_CAST(json_extract_string(e, '$.venue_id') AS BIGINT) END AS venue_id,
         CASE WHEN json_type(e, '$.event_date') = 'VARCHAR'
                   AND regexp_full_match(json_extract_string(e, '$.event_date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(try_strptime(json_extract_string(e, '$.event_date'), '%Y-%m-%d') AS DATE) END
           AS event_date,
         CASE WHEN json_type(e, '$.start_time') = 'VARCHAR'
                   AND regexp_full_match(json_extract_string(e, '$.start_time'),
                                         '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                THEN json_extract_string(e, '$.start_time') END AS start_time
  FROM elements
  WHERE json_type(e) = 'OBJECT')
SELECT source_id, CAST(position AS INTEGER) AS position, venue_id, event_date, start_time,
       md5(CAST(venue_id AS VARCHAR) || strftime(event_date, '%Y-%m-%d') || coalesce(start_time, '00:00:00')) AS uid
FROM records
WHERE venue_id IS NOT NULL AND event_date IS NOT NULL
