SELECT view_id, count(article_id) AS n_articles, count(DISTINCT source_system) AS n_sources,
       count(DISTINCT domain) AS n_domains, count(DISTINCT country) AS n_countries
FROM saved_views LEFT JOIN view_matches USING (view_id)
GROUP BY view_id
