SELECT article_id, title, strip(country) AS label
FROM stored_articles
WHERE title IS NOT NULL AND strip(country) NOT IN ('', 'Unknown', 'Other')
