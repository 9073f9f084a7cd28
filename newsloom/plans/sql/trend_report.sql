WITH dated AS (SELECT published_at::date AS date, country FROM stored_articles WHERE published_at IS NOT NULL),
days AS (SELECT date, count(*) AS n FROM dated GROUP BY date),
leaders AS (SELECT country FROM dated WHERE country IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 5)
SELECT 'daily' AS series, date, 'all' AS country, n, (n + lag(n) OVER w + lag(n, 2) OVER w) / 3 AS moving_avg
FROM days
WINDOW w AS (ORDER BY date)
UNION ALL (SELECT 'busiest', date, 'all', n, NULL FROM days ORDER BY n DESC, date LIMIT 5)
UNION ALL
SELECT 'country', date, leaders.country, count(*) FILTER (dated.country = leaders.country), NULL
FROM dated, leaders
WHERE dated.country IN (SELECT country FROM leaders)
GROUP BY date, leaders.country
