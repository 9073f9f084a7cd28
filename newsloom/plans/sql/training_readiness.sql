WITH labels AS (
    SELECT unnest(['category', 'country_for_ml']) AS target, unnest([category, strip(country_for_ml)]) AS label
    FROM enriched
    WHERE strip(text) <> ''
),
sizes AS (SELECT target, count(*) AS n FROM labels WHERE label NOT IN ('', 'Unknown', 'general') GROUP BY target, label)
SELECT target, coalesce(sum(n), 0)::bigint AS n_labelled, coalesce(sum(n) FILTER (n >= 5), 0)::bigint AS n_rows,
       count(*) FILTER (n >= 5) AS n_classes, n_rows >= 20 AND n_classes >= 2 AS trainable
FROM (VALUES ('category'), ('country_for_ml')) targets(target) LEFT JOIN sizes USING (target)
GROUP BY target
