-- The three most frequent exact RGB colours of each captured image (alpha ignored, a trailing
-- partial group ignored), ties to the colour seen first, padded with '#000000'.
WITH images AS (SELECT save_id, pixels FROM profile_saves WHERE pixels IS NOT NULL),
px AS (
  SELECT save_id, i AS pos, pixels[4 * i + 1] AS r, pixels[4 * i + 2] AS g, pixels[4 * i + 3] AS b
  FROM (SELECT save_id, pixels, unnest(range(len(pixels) // 4)) AS i FROM images)),
counts AS (
  SELECT save_id, printf('#%02x%02x%02x', r, g, b) AS color, count(*) AS n, min(pos) AS first
  FROM px WHERE r IS NOT NULL AND g IS NOT NULL AND b IS NOT NULL GROUP BY save_id, color),
ranked AS (
  SELECT save_id, color, row_number() OVER (PARTITION BY save_id ORDER BY n DESC, first) AS rk FROM counts),
top AS (
  SELECT save_id,
         max(color) FILTER (WHERE rk = 1) AS c1, max(color) FILTER (WHERE rk = 2) AS c2,
         max(color) FILTER (WHERE rk = 3) AS c3
  FROM ranked GROUP BY save_id)
SELECT i.save_id,
       [coalesce(t.c1, '#000000'), coalesce(t.c2, '#000000'), coalesce(t.c3, '#000000')] AS colors
FROM images i LEFT JOIN top t ON t.save_id = i.save_id
