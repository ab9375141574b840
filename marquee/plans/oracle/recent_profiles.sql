-- The ten newest stored profiles by creation time, ties to the higher id, without images.
WITH per_session AS (
  SELECT session_id, min(save_id) AS first_save, max(save_id) AS last_save FROM profile_saves GROUP BY session_id),
profiles AS (
  SELECT CAST(row_number() OVER (ORDER BY p.first_save) AS BIGINT) AS id, p.session_id, l.hex_colors,
         l.persona_json, f.saved_at AS created_at, l.saved_at AS last_accessed_at
  FROM per_session p
  JOIN profile_saves f ON f.save_id = p.first_save
  JOIN profile_saves l ON l.save_id = p.last_save)
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, id DESC) AS INTEGER) AS rank, id, session_id, hex_colors,
       persona_json, created_at, last_accessed_at
FROM profiles
ORDER BY created_at DESC, id DESC
LIMIT 10
