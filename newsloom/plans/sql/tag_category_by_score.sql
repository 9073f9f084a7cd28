SELECT ingest_seq, coalesce(label, 'general') AS category, count(DISTINCT keyword)::int AS score
FROM raw_texts LEFT JOIN ranked_rules ON rule_set = 'category' AND contains(plain, keyword)
GROUP BY ingest_seq, label, precedence
QUALIFY row_number() OVER (PARTITION BY ingest_seq ORDER BY score DESC, precedence) = 1
