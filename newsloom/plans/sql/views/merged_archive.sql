SELECT article_id, author, batch_id, category, content, country, description, domain, fetched_at, ingest_seq, language,
       published_at, social_image, source_name, source_system, title, topic_country, url
FROM (SELECT * FROM stored_articles UNION ALL BY NAME SELECT * FROM timed_rows)
QUALIFY row_number() OVER (PARTITION BY url ORDER BY ingest_seq NULLS FIRST) = 1
