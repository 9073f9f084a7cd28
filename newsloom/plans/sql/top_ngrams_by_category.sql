WITH articles AS (
    SELECT article_id, category, count(*) OVER (PARTITION BY category) AS n_articles
    FROM enriched
    QUALIFY n_articles >= 3
),
terms AS (SELECT * FROM archive_terms JOIN articles USING (article_id) WHERE form = 'doubled'),
vocabulary AS (
    SELECT category, term, count(*) AS df
    FROM terms
    GROUP BY category, term
    QUALIFY row_number() OVER (PARTITION BY category ORDER BY sum(tf) DESC, term) <= 1000
),
unscaled AS (
    SELECT *, tf * (ln((1 + n_articles) / (1 + df)) + 1) AS raw FROM terms JOIN vocabulary USING (category, term)
),
weights AS (SELECT *, raw / sqrt(sum(raw * raw) OVER (PARTITION BY article_id)) AS weight FROM unscaled),
scores AS (SELECT category, term, n_articles, sum(weight) / n_articles AS score FROM weights GROUP BY 1, 2, 3)
SELECT category, row_number() OVER (PARTITION BY category ORDER BY round(score, 9) DESC, term) AS position,
       term, score, n_articles
FROM scores
QUALIFY position <= 10
