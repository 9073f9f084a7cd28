SELECT category, count(*) AS n FROM stored_articles GROUP BY category
