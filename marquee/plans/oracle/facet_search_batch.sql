-- Every parsed request joined with every live event (from 2026-01-25); first 20 matches by date, id.
WITH r AS (SELECT DISTINCT ON (request_id) request_id, reply_body FROM search_replies),
c AS (
  SELECT request_id,
         json_extract_string(CASE WHEN json_valid(reply_body) THEN reply_body END, '$.choices[0].message.content')
           AS content
  FROM r),
k AS (
  SELECT request_id, content,
         trim(regexp_replace(regexp_replace(content, '```json\s*', '', 'g'), '\s*```', '', 'g')) AS raw_text
  FROM c),
j AS (
  SELECT request_id, content, CASE WHEN json_valid(raw_text) THEN raw_text END AS valid_text FROM k),
o AS (
  SELECT request_id, content,
         CASE WHEN json_type(valid_text) = 'OBJECT' THEN valid_text END AS cleaned FROM j),
p AS (
  SELECT request_id,
         json_extract_string(cleaned, '$.v') AS v,
         json_extract_string(cleaned, '$.g') AS g,
         CASE WHEN json_type(cleaned, '$.p_max') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                THEN CAST(json_extract(cleaned, '$.p_max') AS DOUBLE)
              WHEN json_type(cleaned, '$.p_max') = 'VARCHAR'
                THEN TRY_CAST(trim(json_extract_string(cleaned, '$.p_max')) AS DOUBLE) END AS p_max,
         json_type(cleaned, '$.free') = 'BOOLEAN' AND CAST(json_extract(cleaned, '$.free') AS BOOLEAN) AS free
  FROM o
  WHERE content IS NOT NULL AND cleaned IS NOT NULL),
live AS (SELECT * FROM serving_events WHERE event_date >= DATE '2026-01-25'),
m AS (
  SELECT p.request_id, l.event_id, l.event_name, l.venue_name, l.event_date,
         row_number() OVER (PARTITION BY p.request_id ORDER BY l.event_date, l.event_id) AS rank
  FROM p JOIN live l ON
        (p.v IS NULL OR p.v IN ('', '0') OR l.venue_name ILIKE '%' || p.v || '%')
    AND (p.g IS NULL OR p.g IN ('', '0')
         OR coalesce(list_contains(list_transform(string_split(l.genres_concat, ', '), lambda x: lower(x)),
                                   lower(p.g)), false))
    AND (p.p_max IS NULL OR coalesce(l.price_min <= p.p_max OR l.is_free, false))
    AND (NOT coalesce(p.free, false) OR l.is_free))
SELECT request_id, CAST(rank AS INTEGER) AS rank, event_id, event_name, venue_name, event_date,
       CAST(count(*) OVER (PARTITION BY request_id) AS INTEGER) AS result_count
FROM m WHERE rank <= 20
