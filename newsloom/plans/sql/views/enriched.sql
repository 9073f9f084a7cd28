WITH best AS (
    SELECT article_id, rule_set, label
    FROM archive_texts JOIN ranked_rules ON contains(if(rule_set = 'category', plain, doubled), keyword)
    GROUP BY article_id, rule_set, label, precedence
    QUALIFY row_number() OVER (PARTITION BY article_id, rule_set ORDER BY count(DISTINCT keyword) DESC, precedence) = 1
)
SELECT a.article_id, a.published_at, coalesce(a.source_system, 'Unknown') AS source_system, a.text,
       coalesce(topic.label, 'general') AS category, coalesce(a.country, 'Unknown') AS country,
       coalesce(place.label, 'Unknown') AS inferred_country,
       coalesce(place.label, a.country, 'Unknown') AS country_for_ml
FROM archive_texts a
LEFT JOIN best topic ON topic.article_id = a.article_id AND topic.rule_set = 'category'
LEFT JOIN best place ON place.article_id = a.article_id AND place.rule_set = 'text_country'
WHERE a.published_at IS NOT NULL
