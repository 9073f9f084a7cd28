WITH feeds AS (
    SELECT source_system, list(DISTINCT strip(url)) AS urls FROM raw_articles WHERE strip(url) <> '' GROUP BY ALL
)
SELECT a.source_system AS source_a, b.source_system AS source_b, len(a.urls) AS urls_a, len(b.urls) AS urls_b,
       len(a.urls) + len(b.urls) - len(list_distinct(a.urls || b.urls)) AS urls_shared
FROM feeds a JOIN feeds b ON a.source_system < b.source_system
