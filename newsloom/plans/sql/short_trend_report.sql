SELECT *, (n + lag(n) OVER (ORDER BY date)) / 2 AS moving_avg
FROM (SELECT date, count(*) AS n FROM served WHERE date IS NOT NULL GROUP BY date)
