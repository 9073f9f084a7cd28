SELECT article_id, published_at, source_system, source_name, title, category, country, domain, url
FROM served
WHERE regexp_matches(
    concat_ws(' ', title, description, category, country), 'vaccine|technology (china|united states)', 'i'
)
