-- Per listing with known artists: count, names by performance order (NULL first) then id, headliners.
SELECT la.event_id, CAST(count(*) AS INTEGER) AS artist_count,
       string_agg(a.artist_name, ', ' ORDER BY la.performance_order NULLS FIRST, la.artist_id) AS artists_concat,
       string_agg(a.artist_name, ' ' ORDER BY la.performance_order NULLS FIRST, la.artist_id) AS artists_fulltext,
       CAST(count(*) FILTER (WHERE la.is_headliner) AS INTEGER) AS headliners
FROM listing_artists la JOIN artists a ON a.artist_id = la.artist_id
GROUP BY la.event_id
