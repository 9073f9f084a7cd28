WITH weeks AS (SELECT article_id, category, date_trunc('week', published_at)::date + 6 AS week_end FROM enriched),
calendar AS (SELECT unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY))::date AS week_end FROM weeks),
grid AS (SELECT * FROM calendar, (SELECT DISTINCT category FROM weeks))
SELECT category, week_end, count(article_id) AS n, n / nullif(sum(n) OVER (PARTITION BY week_end), 0) AS share
FROM grid LEFT JOIN weeks USING (category, week_end)
GROUP BY category, week_end
