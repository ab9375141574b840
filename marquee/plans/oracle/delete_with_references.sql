-- Row counts before and after deleting the listings named by delete-type admin edits, with cascade.
WITH d AS (
  SELECT DISTINCT CAST(json_extract(raw_edit_data, '$.event_id') AS BIGINT) AS event_id
  FROM admin_edits
  WHERE edit_type = 'delete' AND json_valid(raw_edit_data) AND json_type(raw_edit_data) = 'OBJECT'
    AND json_type(raw_edit_data, '$.event_id') IN ('BIGINT', 'UBIGINT')),
c AS (
  SELECT 'listings' AS table_name, count(*) AS rows_before,
         count(*) FILTER (WHERE event_id IN (SELECT event_id FROM d)) AS rows_deleted FROM listings
  UNION ALL
  SELECT 'listing_genres', count(*), count(*) FILTER (WHERE event_id IN (SELECT event_id FROM d)) FROM listing_genres
  UNION ALL
  SELECT 'listing_artists', count(*), count(*) FILTER (WHERE event_id IN (SELECT event_id FROM d)) FROM listing_artists)
SELECT table_name, CAST(rows_before AS BIGINT) AS rows_before, CAST(rows_deleted AS BIGINT) AS rows_deleted,
       CAST(rows_before - rows_deleted AS BIGINT) AS rows_after
FROM c
