-- Posts of every address, its repeated forms, and its busiest 24 hours.
WITH known AS (SELECT * FROM form_posts WHERE submission_ip <> 'unknown'),
periods AS (
  SELECT a.submission_ip, a.submitted_at, count(DISTINCT b.id) AS n
  FROM known a JOIN known b ON b.submission_ip = a.submission_ip AND b.submitted_at >= a.submitted_at
       AND b.submitted_at < a.submitted_at + INTERVAL 1 DAY
  GROUP BY ALL)
SELECT submission_ip, count(*) AS post_count, count(DISTINCT session_id) AS session_count,
       count(*) - count(DISTINCT raw_form_data) AS repeat_count,
       (SELECT max(n) FROM periods p WHERE p.submission_ip = k.submission_ip) AS peak_count,
       (SELECT arg_max(submitted_at, (n, -epoch_us(submitted_at))) FROM periods p WHERE p.submission_ip = k.submission_ip) AS peak_start
FROM known k GROUP BY submission_ip
