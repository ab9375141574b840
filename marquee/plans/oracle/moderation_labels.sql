-- Event date ('Feb 10, 2026'), source in capitals and arrival ('Feb 3, 8:05 PM') of every listing.
SELECT event_id, strftime(event_date, '%b %-d, %Y') AS date_label, upper(source_type) AS source_label,
       strftime(created_at, '%b %-d, %-I:%M %p') AS submitted_label
FROM listings
