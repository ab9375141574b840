-- The 20 newest quarantined listings.
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, event_id DESC) AS INTEGER) AS rank,
       event_id, event_name, event_date, rejection_reason, created_at
FROM listings WHERE status = 'quarantined'
ORDER BY created_at DESC, event_id DESC
LIMIT 20
