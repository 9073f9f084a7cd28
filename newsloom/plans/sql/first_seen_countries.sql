SELECT 'head' AS section, row_number() OVER (ORDER BY ingest_seq) AS position, country, ingest_seq
FROM raw_articles
QUALIFY position <= 10
UNION ALL
SELECT 'distinct', row_number() OVER (ORDER BY min(ingest_seq)) AS position, strip(country), min(ingest_seq)
FROM raw_articles
WHERE country IS NOT NULL
GROUP BY 3
QUALIFY position <= 20
