SELECT * EXCLUDE (batch_id, author, topic_country)
FROM (SELECT * REPLACE (strip(title) AS title, strip(url) AS url) FROM raw_articles)
WHERE title <> '' AND url <> ''
QUALIFY row_number() OVER (PARTITION BY url, source_system ORDER BY ingest_seq) = 1
