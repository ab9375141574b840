-- Venues created by form posts that chose 'other' and named a new venue: the form's slug rule
-- (runs outside a-z0-9 become '-', then lower case), slugs already in venues rejected, ids above
-- the current maximum in order of each slug's first post, the first post's trimmed name.
WITH forms AS (
  SELECT id, CASE WHEN json_valid(raw_form_data) AND json_type(raw_form_data) = 'OBJECT' THEN raw_form_data END AS f
  FROM form_posts),
posts AS (
  SELECT id, json_extract_string(f, '$.new_venue_name') AS name
  FROM forms
  WHERE json_extract_string(f, '$.venue_id') = 'other'),
slugged AS (
  SELECT id, name, lower(regexp_replace(name, '[^a-z0-9]+', '-', 'g')) AS slug
  FROM posts WHERE name IS NOT NULL AND name <> ''),
firsts AS (
  SELECT slug, min(id) AS first_id, arg_min(trim(name), id) AS name
  FROM slugged WHERE slug NOT IN (SELECT venue_slug FROM venues) GROUP BY slug)
SELECT (SELECT coalesce(max(venue_id), 0) FROM venues) + row_number() OVER (ORDER BY first_id) AS venue_id,
       name AS venue_name, slug AS venue_slug, true AS is_active
FROM firsts
