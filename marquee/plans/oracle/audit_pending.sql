-- Past-dated and venue-less pending listings on 2026-02-01, with the gate's summary text.
WITH c AS (
  SELECT count(*) FILTER (WHERE l.event_date < DATE '2026-02-01') AS past_date_count,
         count(*) FILTER (WHERE v.venue_id IS NULL) AS missing_venue_count
  FROM listings l LEFT JOIN (SELECT DISTINCT venue_id FROM venues) v ON v.venue_id = l.venue_id
  WHERE l.status = 'pending')
SELECT CAST(past_date_count AS BIGINT) AS past_date_count, CAST(missing_venue_count AS BIGINT) AS missing_venue_count,
       CAST(past_date_count + missing_venue_count AS BIGINT) AS error_count, CAST(0 AS BIGINT) AS quarantined_count,
       (CASE WHEN past_date_count > 0 THEN past_date_count || ' events with past dates. ' ELSE '' END) ||
       (CASE WHEN missing_venue_count > 0 THEN missing_venue_count || ' events with missing venues. ' ELSE '' END)
         AS summary
FROM c
