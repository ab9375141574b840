-- Page theme of every stored profile whose document has visuals and metadata objects; a default
-- replaces an absent, null or empty value.
WITH per_session AS (
  SELECT session_id, min(save_id) AS first_save, max(save_id) AS last_save FROM profile_saves GROUP BY session_id),
profiles AS (
  SELECT CAST(row_number() OVER (ORDER BY p.first_save) AS BIGINT) AS id, p.session_id, l.hex_colors,
         l.persona_json, f.saved_at AS created_at, l.saved_at AS last_accessed_at
  FROM per_session p
  JOIN profile_saves f ON f.save_id = p.first_save
  JOIN profile_saves l ON l.save_id = p.last_save),
docs AS (
  SELECT session_id,
         CASE WHEN json_valid(persona_json) AND json_type(persona_json) = 'OBJECT' THEN persona_json END AS doc
  FROM profiles)
SELECT session_id,
       coalesce(nullif(json_extract_string(doc, '$.visuals.bg_color'), ''), '#000000') AS bg_color,
       coalesce(nullif(json_extract_string(doc, '$.visuals.accent_color'), ''), '#00ff00') AS accent_color,
       coalesce(nullif(json_extract_string(doc, '$.visuals.font_type'), ''), 'monospace') AS font_type,
       coalesce(nullif(json_extract_string(doc, '$.visuals.border_style'), ''), 'dotted 3px') AS border_style,
       coalesce(nullif(json_extract_string(doc, '$.metadata.alias'), ''), 'unknown') AS alias
FROM docs
WHERE json_type(doc, '$.visuals') = 'OBJECT' AND json_type(doc, '$.metadata') = 'OBJECT'
