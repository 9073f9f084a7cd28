WITH days AS (
    SELECT published_at::date AS date, date_trunc('week', published_at)::date + 6 AS week_end, count(*) AS n
    FROM timed_rows
    WHERE published_at IS NOT NULL
    GROUP BY ALL
), weeks AS (SELECT unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY))::date AS week_end FROM days)
SELECT 'source' AS section, source_system AS item, count(*) AS n FROM raw_articles WHERE item IS NOT NULL GROUP BY 2
UNION ALL SELECT 'day', date::text, n FROM days
UNION ALL SELECT 'week', week_end::text, coalesce(sum(n), 0)::bigint
          FROM weeks LEFT JOIN days USING (week_end) GROUP BY 2
