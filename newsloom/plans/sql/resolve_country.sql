SELECT 'raw_articles' AS table_name, coalesce(nullif(strip(topic_country), ''), 'Unknown') AS country, count(*) AS n
FROM raw_articles
GROUP BY 2
UNION ALL SELECT 'stored_articles', country, count(*) FROM served GROUP BY country
