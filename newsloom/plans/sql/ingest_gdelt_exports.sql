SELECT * FROM gdelt_articles
