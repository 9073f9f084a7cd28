WITH offered AS (
    SELECT 'topic' AS dashboard, unnest(['source_system', 'category', 'country']) AS facet,
           unnest([source_system, category, country_for_ml]) AS item
    FROM enriched
    UNION
    SELECT 'focus', facet, coalesce(nullif(strip(written), ''), 'Unknown')
    FROM (
        SELECT unnest(['source_system', 'category', 'country']) AS facet,
               unnest([source_system, category, topic_country]) AS written
        FROM raw_articles
    )
    UNION
    SELECT 'focus', unnest(['start_date', 'end_date']), unnest([min(published_at), max(published_at)])::date::text
    FROM timed_rows
), marked AS (
    SELECT *, item IN ('Pakistan', 'Iran', 'Palestine', 'Israel', 'United States') AS in_focus
    FROM offered
    WHERE item IS NOT NULL
)
SELECT dashboard, facet, item, row_number() OVER (PARTITION BY dashboard, facet ORDER BY item) AS position,
       facet <> 'country'
           OR dashboard = 'focus' AND (in_focus OR NOT bool_or(in_focus) OVER (PARTITION BY dashboard, facet))
           AS preselected
FROM marked
