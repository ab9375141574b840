-- Raw rows by table and day; those of days before 2025-11-03 are in the archive.
SELECT table_name, day, count(*) AS row_count, min(id) AS first_id, max(id) AS last_id, day < DATE '2025-11-03' AS archived
FROM (SELECT 'scrape_runs' AS table_name, CAST(scraped_at AS DATE) AS day, id FROM scrape_runs
      UNION ALL SELECT 'form_posts', CAST(submitted_at AS DATE), id FROM form_posts
      UNION ALL SELECT 'admin_edits', CAST(edited_at AS DATE), id FROM admin_edits)
GROUP BY table_name, day
