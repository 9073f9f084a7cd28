SELECT ingest_seq, country, lowered(plain) AS plain, lowered(doubled) AS doubled
FROM (
    SELECT *, concat(title, ' ', description) AS plain, concat(title, title, ' ', description) AS doubled
    FROM raw_articles
)
