-- One row per run with object records: the records re-bundled as one compact JSON array in
-- position order, their count, and the first record's scraper version (default 'v1.0.0').
WITH runs AS (
  SELECT id, scraper_source, scraped_at, json_extract(raw_payload, '$[*]') AS items
  FROM scrape_runs
  WHERE json_valid(raw_payload) AND json_type(raw_payload) = 'ARRAY'),
objects AS (
  SELECT * FROM (
    SELECT id, scraper_source, scraped_at, unnest(range(len(items))) AS position, unnest(items) AS e FROM runs)
  WHERE json_type(e) = 'OBJECT'),
firsts AS (
  SELECT id, json_extract_string(e, '$.scraper_version') AS version
  FROM (SELECT id, e, row_number() OVER (PARTITION BY id ORDER BY position) AS rn FROM objects)
  WHERE rn = 1)
SELECT o.id AS run_id, any_value(o.scraper_source) AS scraper_source, any_value(o.scraped_at) AS scraped_at,
       CAST(count(*) AS INTEGER) AS record_count, coalesce(any_value(f.version), 'v1.0.0') AS scraper_version,
       '[' || string_agg(CAST(o.e AS VARCHAR), ',' ORDER BY o.position) || ']' AS records
FROM objects o JOIN firsts f ON f.id = o.id
GROUP BY o.id
