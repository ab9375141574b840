-- Per status value: listing count and event date range.
SELECT status, CAST(count(*) AS BIGINT) AS event_count, min(event_date) AS earliest_date,
       max(event_date) AS latest_date
FROM listings GROUP BY status
