WITH layouts AS (
    SELECT header AS names, count(*) AS n_files, sum(len(records))::bigint AS n_records,
           ['source_name', 'title', 'description', 'url', 'published_at', 'fetched_at', 'country', 'category', 'domain',
            'language', 'social_image', 'source_system'] AS canonical
    FROM landed_files
    WHERE status = 'ok'
    GROUP BY header
)
SELECT array_to_string(names, ',') AS header, len(names)::int AS n_columns, n_files, n_records,
       list_sort([name FOR name IN canonical IF NOT list_contains(names, name)]) AS missing_columns,
       list_sort(list_distinct([name FOR name IN names IF NOT list_contains(canonical, name)])) AS extra_columns
FROM layouts
