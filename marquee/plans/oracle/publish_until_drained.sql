-- Scheduled publish rounds until one publishes nothing.  Pending listings in id order hold
-- positions 1..N; a round takes the 500 lowest still pending, so round r reaches position
-- 500 + (listings published before it), and publishes those with a venue up to there.
WITH RECURSIVE pending AS (
  SELECT row_number() OVER (ORDER BY event_id) AS pos,
         CASE WHEN venue_id IN (SELECT venue_id FROM venues) THEN 1 ELSE 0 END AS publishable
  FROM listings WHERE status = 'pending'),
upto AS (SELECT pos, sum(publishable) OVER (ORDER BY pos) AS published FROM pending),
total AS (SELECT count(*) AS n FROM pending),
rounds(round, published_total, published_count) AS (
  SELECT 1, coalesce((SELECT max(published) FROM upto WHERE pos <= 500), 0),
         coalesce((SELECT max(published) FROM upto WHERE pos <= 500), 0)
  UNION ALL
  SELECT r.round + 1,
         coalesce((SELECT max(u.published) FROM upto u WHERE u.pos <= 500 + r.published_total), 0),
         coalesce((SELECT max(u.published) FROM upto u WHERE u.pos <= 500 + r.published_total), 0)
           - r.published_total
  FROM rounds r WHERE r.published_count > 0)
SELECT CAST(round AS INTEGER) AS round, CAST(published_count AS BIGINT) AS published_count,
       CAST((SELECT n FROM total) - published_total AS BIGINT) AS pending_left
FROM rounds
