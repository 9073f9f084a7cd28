SELECT 'rows' AS metric, 'all' AS subject, count(*) AS n FROM raw_articles
UNION ALL SELECT 'columns', 'all', 14
UNION ALL SELECT 'duplicate_urls', 'all', count(*) - (SELECT count(*) FROM first_rows) FROM raw_articles
UNION ALL SELECT 'invalid_dates', 'all', count(*) FROM timed_rows WHERE published_at IS NULL
UNION ALL SELECT 'empty_titles', 'all', count(*) FROM raw_articles WHERE coalesce(strip(title), '') = ''
UNION ALL SELECT 'nulls', column_name, count(*) - count(cell) FROM raw_cells GROUP BY column_name
UNION ALL SELECT 'rows_by_source', source_system, count(*) FROM raw_articles GROUP BY source_system
