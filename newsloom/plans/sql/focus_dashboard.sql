WITH shown AS (
    SELECT coalesce(nullif(strip(topic_country), ''), 'Unknown') AS place,
           place IN ('Pakistan', 'Iran', 'Palestine', 'Israel', 'United States') AS in_focus,
           coalesce(nullif(strip(source_system), ''), 'Unknown') AS feed, coalesce(domain, 'Unknown') AS host,
           date_trunc('week', published_at)::date + 6 AS week_end
    FROM timed_rows
),
kept AS (SELECT * FROM shown QUALIFY (in_focus OR NOT bool_or(in_focus) OVER ()) AND week_end IS NOT NULL),
calendar AS (SELECT unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY))::date AS week_end FROM kept)
SELECT 'kpi' AS panel, unnest(['articles', 'sources', 'domains', 'countries']) AS item,
       unnest([count(*), count(DISTINCT feed), count(DISTINCT host), count(DISTINCT place)]) AS n
FROM kept
UNION ALL SELECT 'source', feed, count(*) FROM kept GROUP BY 2
UNION ALL SELECT 'week', week_end::text, count(feed) FROM calendar LEFT JOIN kept USING (week_end) GROUP BY 2
UNION ALL (SELECT 'top_domain', host, count(*) FROM kept GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 10)
UNION ALL (SELECT 'top_country', place, count(*) FROM kept GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 10)
UNION ALL SELECT 'focus', place, count(*) FROM kept WHERE in_focus GROUP BY 2
