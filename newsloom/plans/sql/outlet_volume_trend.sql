WITH days AS (
    SELECT strip(source_name) AS source_name, published_at::date AS date, count(*) AS n
    FROM stored_articles
    GROUP BY 1, 2
)
SELECT *, (n + lag(n) OVER w + lag(n, 2) OVER w) / 3 AS moving_avg
FROM days
WHERE source_name <> '' AND date IS NOT NULL
WINDOW w AS (PARTITION BY source_name ORDER BY date)
