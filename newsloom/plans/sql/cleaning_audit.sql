WITH fates AS (
    SELECT source_system,
           CASE WHEN row_number() OVER (PARTITION BY url ORDER BY ingest_seq) > 1 THEN 'duplicate'
                WHEN url IS NULL OR coalesce(title, '') IN ('', 'nan', 'None') THEN 'missing'
                WHEN published_at IS NULL THEN 'bad date'
                ELSE 'kept' END AS fate
    FROM timed_rows
)
SELECT source_system, count(*) AS rows_before, count(*) FILTER (fate = 'duplicate') AS dropped_duplicate,
       count(*) FILTER (fate = 'missing') AS dropped_missing, count(*) FILTER (fate = 'bad date') AS dropped_bad_date,
       count(*) FILTER (fate = 'kept') AS rows_after
FROM fates
GROUP BY source_system
