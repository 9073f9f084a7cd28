SELECT * FROM worldnews_articles
