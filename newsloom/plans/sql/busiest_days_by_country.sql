SELECT country, row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, date) AS position, date, count(*) AS n
FROM served
WHERE date IS NOT NULL
GROUP BY country, date
QUALIFY position <= 5
