WITH loaded AS (
    SELECT * FROM newsapi_articles QUALIFY row_number() OVER (PARTITION BY url ORDER BY batch_id) = 1
), cleaned AS (
    SELECT url, date_trunc('week', published_at)::date + 6 AS week_end,
           if(source_name NOT IN ('', 'nan', 'None'), source_name, 'Unknown') AS outlet,
           concat(title, ' ', if(description NOT IN ('', 'nan', 'None'), description, 'No description')) AS plain
    FROM loaded WHERE title NOT IN ('', 'nan', 'None') AND published_at IS NOT NULL
), hits AS (
    SELECT DISTINCT url, week_end, label, precedence, keyword
    FROM cleaned JOIN ranked_rules ON rule_set = 'category' AND contains(lowered(plain), keyword)
), best AS (
    SELECT url, label FROM hits GROUP BY url, label, precedence
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY count(*) DESC, precedence) = 1
)
SELECT 'source' AS section, outlet AS item, week_end, count(*) AS n FROM cleaned GROUP BY ALL
UNION ALL SELECT 'category', coalesce(label, 'general'), week_end, count(*) FROM cleaned LEFT JOIN best USING (url) GROUP BY ALL
UNION ALL SELECT 'keyword', keyword, week_end, count(DISTINCT url) FROM hits GROUP BY ALL
