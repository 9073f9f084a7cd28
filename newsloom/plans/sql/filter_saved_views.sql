SELECT view_id, article_id, published_at, source_system, source_name, title, category, country, domain, url
FROM view_matches
