WITH dated AS (
    SELECT article_id, date_trunc('week', published_at)::date + 6 AS week_end
    FROM stored_articles WHERE published_at IS NOT NULL
), weeks AS (
    SELECT week_end, count(*) AS n_articles, lag(week_end) OVER w AS week_before, lag(count(*)) OVER w AS n_articles_before
    FROM dated GROUP BY week_end WINDOW w AS (ORDER BY week_end)
), counts AS (
    SELECT week_end, term, count(*) AS n FROM archive_terms JOIN dated USING (article_id) WHERE form = 'plain' GROUP BY ALL
), gains AS (
    SELECT weeks.*, own.term, own.n, coalesce(earlier.n, 0) AS n_before,
           own.n * n_articles_before - n_before * n_articles AS gain
    FROM counts own JOIN weeks USING (week_end)
    LEFT JOIN counts earlier ON earlier.week_end = week_before AND earlier.term = own.term
)
SELECT week_end, row_number() OVER (PARTITION BY week_end ORDER BY gain DESC, term) AS position, term, n, n_articles,
       n_before, n_articles_before, n / n_articles - n_before / n_articles_before AS rise
FROM gains WHERE gain > 0 QUALIFY position <= 10
