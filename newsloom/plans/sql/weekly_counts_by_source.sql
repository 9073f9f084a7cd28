WITH weeks AS (SELECT article_id, source_system, date_trunc('week', date)::date + 6 AS week_end FROM served),
calendar AS (
    SELECT source_system, unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY))::date AS week_end
    FROM weeks
    GROUP BY 1
)
SELECT source_system, week_end, count(article_id) AS n
FROM calendar LEFT JOIN weeks USING (source_system, week_end)
GROUP BY ALL
