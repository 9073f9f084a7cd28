SELECT row_number() OVER (ORDER BY count(*) DESC, country NULLS LAST) AS position, country, count(*) AS n
FROM raw_articles
GROUP BY country
QUALIFY position <= 20
