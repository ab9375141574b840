-- Every form post whose data is a JSON object, re-encoded compactly, with the client IP and user
-- agent or 'unknown' when missing or empty.
SELECT id, submitted_at,
       CASE WHEN submission_ip IS NULL OR submission_ip = '' THEN 'unknown' ELSE submission_ip END AS submission_ip,
       CASE WHEN user_agent IS NULL OR user_agent = '' THEN 'unknown' ELSE user_agent END AS user_agent,
       CAST(json(f) AS VARCHAR) AS form_data
FROM (SELECT *, CASE WHEN json_valid(raw_form_data) AND json_type(raw_form_data) = 'OBJECT'
                     THEN raw_form_data END AS f
      FROM form_posts)
WHERE f IS NOT NULL
