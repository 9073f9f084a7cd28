SELECT country, row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, source_name) AS position,
       source_name, count(*) AS n
FROM served
GROUP BY country, source_name
QUALIFY position <= 10
