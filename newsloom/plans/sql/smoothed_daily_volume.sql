WITH chosen AS (SELECT * FROM served WHERE date BETWEEN '2026-01-01' AND '2026-04-24'),
calendar AS (
    SELECT category, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::date AS date FROM chosen GROUP BY 1
),
days AS (
    SELECT category, date, count(article_id) AS n FROM calendar LEFT JOIN chosen USING (category, date) GROUP BY ALL
)
SELECT *, (n + lag(n) OVER (PARTITION BY category ORDER BY date)) / 2 AS smoothed FROM days QUALIFY smoothed IS NOT NULL
