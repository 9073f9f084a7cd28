SELECT table_name, coalesce(strftime(published_at, '%Y-%m'), 'undated') AS month, count(*) AS n_articles,
       min(published_at) AS first_published, max(published_at) AS last_published,
       count(*) FILTER (published_at::date BETWEEN '2026-03-01' AND '2026-04-23') AS n_in_range
FROM (
    SELECT 'archive' AS table_name, published_at FROM merged_archive
    UNION ALL
    SELECT 'cleaned', published_at FROM merged_archive
    WHERE url IS NOT NULL AND published_at IS NOT NULL AND title NOT IN ('', 'nan', 'None')
)
GROUP BY ALL
