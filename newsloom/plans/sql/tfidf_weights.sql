WITH terms AS (SELECT * FROM archive_terms WHERE form = 'doubled'),
vocabulary AS (
    SELECT term, count(*) AS df, (SELECT count(*) FROM stored_articles) AS n
    FROM terms
    GROUP BY term
    HAVING df >= 2 AND df <= 0.9 * (SELECT count(*) FROM stored_articles)
    ORDER BY sum(tf) DESC, term
    LIMIT 5000
),
unscaled AS (SELECT *, tf * (ln((1 + n) / (1 + df)) + 1) AS raw FROM terms JOIN vocabulary USING (term))
SELECT article_id, term, tf, df, raw / sqrt(sum(raw * raw) OVER (PARTITION BY article_id)) AS weight FROM unscaled
