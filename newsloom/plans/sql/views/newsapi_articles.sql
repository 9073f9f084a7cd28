WITH flat AS (
    SELECT *, entry ->> 'url' AS url, entry ->> 'publishedAt' AS published,
           concat(entry ->> 'title', ' ', entry ->> 'description') AS plain
    FROM newsapi_entries
)
SELECT batch_id, request_seq, place, entry ->> '$.source.name' AS source_name, entry ->> 'author' AS author,
       coalesce(entry ->> 'title', '') AS title, coalesce(entry ->> 'description', '') AS description, url,
       utc(published) AS published_at, last_fetched AS fetched_at,
       coalesce((SELECT arg_min(label, rule_id) FROM keyword_rules
                 WHERE rule_set = 'feed_country' AND contains(lowered(plain), keyword)), 'Other') AS country,
       'broad_news' AS category, 'Unknown' AS domain, 'en' AS language, entry ->> 'urlToImage' AS social_image,
       'NewsAPI' AS source_system
FROM flat
WHERE url IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY batch_id, url ORDER BY request_seq, place) = 1
