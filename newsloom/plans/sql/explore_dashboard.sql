WITH kept AS (
    SELECT *
    FROM served
    WHERE source_system IN ('NewsAPI', 'GDELT', 'WorldNewsAPI')
      AND category IN ('broad_news', 'geopolitics', 'technology')
      AND date BETWEEN '2026-03-01' AND '2026-04-23'
      AND regexp_matches(concat_ws(' ', title, description, category, country), 'border|trade|election', 'i')
), calendar AS (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::date AS date FROM kept)
SELECT 'kpi' AS panel, unnest(['articles', 'sources', 'domains', 'countries']) AS item,
       unnest([count(*), count(DISTINCT source_system), count(DISTINCT domain), count(DISTINCT country)]) AS n
FROM kept
UNION ALL SELECT 'source', source_system, count(*) FROM kept GROUP BY 2
UNION ALL SELECT 'day', date::text, count(article_id) FROM calendar LEFT JOIN kept USING (date) GROUP BY 2
UNION ALL (SELECT 'top_domain', domain, count(*) FROM kept GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 10)
UNION ALL (SELECT 'top_country', country, count(*) FROM kept GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 10)
