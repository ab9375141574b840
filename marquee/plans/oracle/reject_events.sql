-- Listings named by delete-type admin edits become rejected; the latest edit's trimmed note wins.
WITH d AS (
  SELECT id, edited_at, CAST(json_extract(raw_edit_data, '$.event_id') AS BIGINT) AS event_id,
         CASE WHEN trim(edit_notes) IS NULL OR trim(edit_notes) = '' THEN 'Rejected by admin'
              ELSE trim(edit_notes) END AS reason
  FROM admin_edits
  WHERE edit_type = 'delete' AND json_valid(raw_edit_data) AND json_type(raw_edit_data) = 'OBJECT'
    AND json_type(raw_edit_data, '$.event_id') IN ('BIGINT', 'UBIGINT')),
latest AS (SELECT event_id, arg_max(reason, (edited_at, id)) AS reason FROM d GROUP BY event_id)
SELECT l.event_id, 'rejected' AS status, latest.reason AS rejection_reason,
       TIMESTAMP '2026-02-01 12:00:00' AS updated_at
FROM latest JOIN listings l ON l.event_id = latest.event_id
