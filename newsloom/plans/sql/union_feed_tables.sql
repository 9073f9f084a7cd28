SELECT 1 AS feed_no, * EXCLUDE (batch_id, request_seq, place) FROM newsapi_articles
UNION ALL BY NAME SELECT 2 AS feed_no, * EXCLUDE (file_path, record_no) FROM gdelt_articles
UNION ALL BY NAME SELECT 3 AS feed_no, * EXCLUDE (batch_id) FROM worldnews_articles
