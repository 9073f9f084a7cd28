SELECT row_number() OVER (ORDER BY published_at DESC NULLS LAST, article_id) AS position, *
FROM stored_articles
WHERE category = 'technology'
