SELECT * REPLACE (utc(published_at) AS published_at, utc(fetched_at) AS fetched_at) FROM raw_articles
