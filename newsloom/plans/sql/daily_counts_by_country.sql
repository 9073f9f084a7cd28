WITH calendar AS (
    SELECT country, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::date AS date FROM served GROUP BY 1
)
SELECT country, date, count(article_id) AS n FROM calendar LEFT JOIN served USING (country, date) GROUP BY ALL
