-- Every stored profile whose document is an object with a string metadata.alias, decoded, with
-- its colour list and ISO times.
WITH per_session AS (
  SELECT session_id, min(save_id) AS first_save, max(save_id) AS last_save FROM profile_saves GROUP BY session_id),
profiles AS (
  SELECT CAST(row_number() OVER (ORDER BY p.first_save) AS BIGINT) AS id, p.session_id, l.hex_colors,
         l.persona_json, f.saved_at AS created_at, l.saved_at AS last_accessed_at
  FROM per_session p
  JOIN profile_saves f ON f.save_id = p.first_save
  JOIN profile_saves l ON l.save_id = p.last_save),
docs AS (
  SELECT *,
         CASE WHEN json_valid(persona_json) AND json_type(persona_json) = 'OBJECT' THEN persona_json END AS doc,
         CASE WHEN json_valid(hex_colors) AND json_type(hex_colors) = 'ARRAY' THEN hex_colors END AS colors_doc
  FROM profiles)
SELECT session_id, json_extract_string(doc, '$.metadata.alias') AS alias,
       json_extract_string(doc, '$.module') AS module,
       json_extract_string(doc, '$.metadata.alignment') AS alignment,
       CASE WHEN json_type(doc, '$.metadata.aura') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(doc, '$.metadata.aura') AS INTEGER) END AS aura,
       CAST(json_extract_string(colors_doc, '$[*]') AS VARCHAR[]) AS colors,
       strftime(created_at, '%Y-%m-%dT%H:%M:%S') AS created_iso,
       strftime(last_accessed_at, '%Y-%m-%dT%H:%M:%S') AS accessed_iso
FROM docs
WHERE json_type(doc, '$.metadata.alias') = 'VARCHAR'
