-- Stored profiles: one per distinct session.
SELECT CAST(count(DISTINCT session_id) AS BIGINT) AS profile_count FROM profile_saves
