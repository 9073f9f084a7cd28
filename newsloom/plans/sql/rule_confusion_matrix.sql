WITH axis AS (SELECT DISTINCT unnest([actual, predicted]) AS label FROM rule_predictions),
grid AS (SELECT a.label AS actual, p.label AS predicted FROM axis a, axis p),
seen AS (SELECT actual, predicted, count(*) AS n FROM rule_predictions GROUP BY ALL)
SELECT actual, predicted, coalesce(n, 0) AS n FROM grid LEFT JOIN seen USING (actual, predicted)
