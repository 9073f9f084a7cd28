SELECT * EXCLUDE (topic_country) REPLACE (
    if(source_name NOT IN ('', 'nan', 'None'), source_name, 'Unknown') AS source_name,
    if(author NOT IN ('', 'nan', 'None'), author, 'Unknown') AS author,
    if(description NOT IN ('', 'nan', 'None'), description, 'No description') AS description,
    if(category NOT IN ('', 'nan', 'None'), category, NULL) AS category,
    coalesce(country, 'Unknown') AS country,
    coalesce(social_image, 'N/A') AS social_image,
    utc(published_at) AS published_at
)
FROM first_rows
WHERE url IS NOT NULL AND title NOT IN ('', 'nan', 'None') AND utc(published_at) IS NOT NULL
