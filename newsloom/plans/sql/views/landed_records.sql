SELECT file_path, file_name, landed_at, record_no,
       cells[list_position(header, 'source_name')] AS source_name, cells[list_position(header, 'author')] AS author,
       cells[list_position(header, 'title')] AS title, cells[list_position(header, 'description')] AS description,
       cells[list_position(header, 'url')] AS url, cells[list_position(header, 'published_at')] AS published_at,
       cells[list_position(header, 'fetched_at')] AS fetched_at, cells[list_position(header, 'country')] AS country,
       cells[list_position(header, 'category')] AS category, cells[list_position(header, 'domain')] AS domain,
       cells[list_position(header, 'language')] AS language,
       cells[list_position(header, 'social_image')] AS social_image, source_system,
       cells[list_position(header, 'topic_country')] AS topic_country
FROM landed_cells
