SELECT * EXCLUDE (request_seq, place) FROM newsapi_articles
