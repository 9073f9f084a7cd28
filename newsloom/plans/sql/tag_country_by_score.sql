SELECT ingest_seq, coalesce(label, 'Unknown') AS inferred_country, count(DISTINCT keyword)::int AS score,
       coalesce(label, country, 'Unknown') AS country_for_ml
FROM raw_texts LEFT JOIN ranked_rules ON rule_set = 'text_country' AND contains(doubled, keyword)
GROUP BY ingest_seq, country, label, precedence
QUALIFY row_number() OVER (PARTITION BY ingest_seq ORDER BY score DESC, precedence) = 1
