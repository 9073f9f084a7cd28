SELECT ingest_seq, coalesce(arg_min(label, rule_id), 'Other') AS country
FROM raw_texts LEFT JOIN keyword_rules ON rule_set = 'feed_country' AND contains(plain, keyword)
GROUP BY ingest_seq
