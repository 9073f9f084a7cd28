WITH cleaned AS (
    SELECT strip(country) AS label
    FROM combined
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY file_path, record_no) = 1
        AND title NOT IN ('nan', 'None') AND utc(published_at) IS NOT NULL
), classes AS (
    SELECT count(*) AS n FROM cleaned WHERE label NOT IN ('', 'Unknown', 'Other') GROUP BY label HAVING n >= 5
), sizes AS (
    SELECT (SELECT count(*) FROM landed_records) AS landed, (SELECT count(*) FROM combined) AS merged,
           (SELECT count(*) FROM cleaned) AS kept, (SELECT if(count(*) >= 2, sum(n), 0)::bigint FROM classes) AS used
)
SELECT unnest([1, 2, 3, 4, 5]) AS stage_no, unnest(['merge', 'clean', 'validate', 'analyze', 'train']) AS stage,
       unnest([landed, merged, merged, merged, kept]) AS rows_in,
       unnest([merged, kept, merged, merged, used]) AS rows_out
FROM sizes
