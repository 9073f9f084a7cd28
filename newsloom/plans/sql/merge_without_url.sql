SELECT article_id, author, category, content, country, description, domain, ingest_seq, language, published_at,
       social_image, source_name, source_system, title, topic_country
FROM (SELECT * FROM stored_articles UNION ALL BY NAME SELECT * FROM timed_rows)
QUALIFY row_number() OVER (
    PARTITION BY author, category, content, country, description, domain, language, published_at, social_image,
                 source_name, source_system, title, topic_country
    ORDER BY article_id NULLS LAST, ingest_seq
) = 1
