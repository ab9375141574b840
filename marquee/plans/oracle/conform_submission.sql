-- Every form post whose data is a JSON object, mapped to the listing shape with the form's
-- defaults: '' and '0' mean not given; a present free box clears both prices.
WITH forms AS (
  SELECT id, CASE WHEN json_valid(raw_form_data) AND json_type(raw_form_data) = 'OBJECT' THEN raw_form_data END AS f
  FROM form_posts),
vals AS (
  SELECT id, f,
         json_extract_string(f, '$.venue_id') AS venue,
         json_extract_string(f, '$.is_free') IS NOT NULL AS free,
         nullif(nullif(json_extract_string(f, '$.start_time'), ''), '0') AS start_text,
         nullif(nullif(json_extract_string(f, '$.end_time'), ''), '0') AS end_text,
         nullif(nullif(json_extract_string(f, '$.price_min'), ''), '0') AS pmin_text,
         nullif(nullif(json_extract_string(f, '$.price_max'), ''), '0') AS pmax_text,
         json_extract_string(f, '$.event_date') AS date_text
  FROM forms WHERE f IS NOT NULL)
SELECT id AS source_id,
       CASE WHEN regexp_full_match(venue, '[0-9]+') THEN TRY_CAST(venue AS BIGINT) END AS venue_id,
       json_extract_string(f, '$.event_name') AS event_name,
       CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(try_strptime(date_text, '%Y-%m-%d') AS DATE) END AS event_date,
       CASE WHEN regexp_full_match(start_text, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN start_text
            WHEN regexp_full_match(start_text, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN start_text || ':00' END
         AS start_time,
       CASE WHEN regexp_full_match(end_text, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN end_text
            WHEN regexp_full_match(end_text, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN end_text || ':00' END AS end_time,
       json_extract_string(f, '$.genres_concat') AS genres_concat,
       CASE WHEN NOT free THEN TRY_CAST(pmin_text AS DECIMAL(8, 2)) END AS price_min,
       CASE WHEN NOT free THEN TRY_CAST(pmax_text AS DECIMAL(8, 2)) END AS price_max,
       free AS is_free,
       nullif(nullif(json_extract_string(f, '$.description'), ''), '0') AS description,
       coalesce(nullif(nullif(json_extract_string(f, '$.age_restriction'), ''), '0'), 'all_ages') AS age_restriction,
       nullif(nullif(json_extract_string(f, '$.ticket_url'), ''), '0') AS ticket_url,
       'user_submission' AS source_type
FROM vals
