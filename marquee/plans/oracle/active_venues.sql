-- Active venues ranked by lower-case name then id.
SELECT CAST(row_number() OVER (ORDER BY lower(venue_name), venue_id) AS INTEGER) AS rank, venue_id, venue_name
FROM venues WHERE is_active
