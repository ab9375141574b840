-- One stored profile per session: numbered by first save, the last save's colours, document and
-- image (NULL included), first save's time as created_at and last save's as last_accessed_at.
WITH per_session AS (
  SELECT session_id, min(save_id) AS first_save, max(save_id) AS last_save FROM profile_saves GROUP BY session_id)
SELECT CAST(row_number() OVER (ORDER BY p.first_save) AS BIGINT) AS id, p.session_id, l.hex_colors,
       l.persona_json, l.pixels, f.saved_at AS created_at, l.saved_at AS last_accessed_at
FROM per_session p
JOIN profile_saves f ON f.save_id = p.first_save
JOIN profile_saves l ON l.save_id = p.last_save
