-- Listings with status exactly 'quarantined'.
SELECT * FROM listings WHERE status = 'quarantined'
