SELECT ingest_seq, coalesce(nullif(strip(source_name), ''), 'Unknown') AS source_name,
       coalesce(strip(title), '') AS title, coalesce(nullif(strip(description), ''), 'No description') AS description,
       coalesce(strip(url), '') AS url, published_at, coalesce(nullif(strip(country), ''), 'Unknown') AS country,
       coalesce(nullif(strip(category), ''), 'Unknown') AS category,
       coalesce(nullif(strip(domain), ''), 'Unknown') AS domain,
       coalesce(nullif(strip(language), ''), 'unknown') AS language,
       coalesce(nullif(strip(social_image), ''), 'N/A') AS social_image,
       coalesce(nullif(strip(source_system), ''), 'Unknown') AS source_system
FROM timed_rows
