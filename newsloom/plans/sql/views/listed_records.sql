SELECT * REPLACE (utc(published_at) AS published_at, utc(fetched_at) AS fetched_at),
       list_position(
           ['processed_news.csv', 'processed_gdelt_news.csv', 'processed_worldnews.csv'], file_name
       ) AS feed_no
FROM landed_records
WHERE feed_no IS NOT NULL
