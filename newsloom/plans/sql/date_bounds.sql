SELECT min(published_at) AS first_published, max(published_at) AS last_published,
       min(published_at)::date AS first_date, max(published_at)::date AS last_date,
       count(published_at) AS n_valid, count(*) - count(published_at) AS n_invalid
FROM timed_rows
