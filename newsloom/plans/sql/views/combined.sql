SELECT *
FROM (SELECT * REPLACE (strip(title) AS title, strip(url) AS url) FROM landed_records)
WHERE title <> '' AND url <> ''
QUALIFY row_number() OVER (PARTITION BY url, source_system ORDER BY file_path, record_no) = 1
