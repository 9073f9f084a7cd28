WITH counts AS (SELECT column_name, cell, count(*) AS n FROM raw_cells WHERE cell IS NOT NULL GROUP BY ALL)
SELECT 'total' AS section, 'all' AS item, count(*) AS n FROM raw_articles
UNION ALL SELECT 'source', cell, n FROM counts WHERE column_name = 'source_system'
UNION ALL SELECT 'day', published_at::date::text, count(*) FROM timed_rows WHERE published_at IS NOT NULL GROUP BY 2
UNION ALL SELECT 'top_' || column_name, cell, n FROM counts WHERE column_name IN ('domain', 'country')
          QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY n DESC, cell) <= 10
UNION ALL SELECT 'nulls', column_name, count(*) - count(cell) FROM raw_cells GROUP BY column_name
