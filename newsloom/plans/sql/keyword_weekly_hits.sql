SELECT rule_id, rule_set, label, keyword, date_trunc('week', published_at)::date + 6 AS week_end, count(*) AS n
FROM archive_texts JOIN keyword_rules ON contains(plain, keyword)
WHERE published_at IS NOT NULL
GROUP BY ALL
