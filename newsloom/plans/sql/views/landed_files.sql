WITH texts AS (
    SELECT *, regexp_extract(file_path, '[^/]*$') AS file_name, regexp_replace(content, '^\x{FEFF}', '') AS body
    FROM feed_files
), split AS (
    SELECT *, regexp_full_match(body || ',', '(("([^"]|"")*"|[^",\r\n][^,\r\n]*)?[,\r\n])*') AS quotes_close,
           [
               [if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
                FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)]
               FOR line IN regexp_extract_all(body, '(?:"[^"]*"|[^\r\n])+')
           ] AS lines
    FROM texts
)
SELECT file_path, file_name, landed_at, strlen(content) AS n_bytes, lines[1] AS header, lines[2:] AS records,
       CASE WHEN NOT ends_with(file_name, '.csv') THEN 'ignored'
            WHEN file_name IN ('combined_news.csv', 'cleaned_news.csv', 'old_combined.csv', 'old_cleaned.csv')
                THEN 'old_output'
            WHEN content = '' THEN 'empty'
            WHEN len(lines) = 0 OR NOT quotes_close OR list_max([len(line) FOR line IN lines]) > len(lines[1])
                THEN 'broken'
            WHEN len(lines) = 1 THEN 'no_rows'
            ELSE 'ok' END AS status,
       CASE WHEN contains(lower(file_name), 'gdelt') THEN 'GDELT'
            WHEN contains(lower(file_name), 'world') THEN 'WorldNewsAPI'
            WHEN contains(lower(file_name), 'news') THEN 'NewsAPI'
            ELSE 'Unknown' END AS source_system
FROM split
