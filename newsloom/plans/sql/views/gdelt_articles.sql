SELECT * EXCLUDE (file_name, landed_at, author, topic_country)
         REPLACE (utc(published_at) AS published_at, utc(fetched_at) AS fetched_at)
FROM landed_records
WHERE source_system = 'GDELT'
