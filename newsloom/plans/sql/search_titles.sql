SELECT article_id, a.published_at, a.title, served.country, a.url
FROM stored_articles a JOIN served USING (article_id)
WHERE served.country IN ('Pakistan', 'Iran', 'Palestine', 'Israel', 'United States')
  AND regexp_matches(a.title, 'border|café|trade (plan|deal)', 'i')
