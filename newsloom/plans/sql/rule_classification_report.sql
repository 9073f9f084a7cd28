WITH tallies AS (
    SELECT label, count(*) FILTER (actual = label) AS support, count(*) FILTER (predicted = label) AS chosen,
           count(*) FILTER (actual = predicted) AS correct
    FROM (SELECT *, unnest(list_distinct([actual, predicted])) AS label FROM rule_predictions)
    GROUP BY label
), classes AS (
    SELECT *, if(chosen = 0, 0, correct / chosen) AS p, if(support = 0, 0, correct / support) AS r,
           if(p + r = 0, 0, 2 * p * r / (p + r)) AS f1, sum(support) OVER ()::bigint AS total
    FROM tallies
)
SELECT 'class' AS kind, label, p AS "precision", r AS recall, f1, support FROM classes
UNION ALL SELECT 'accuracy', 'all', sum(correct) / total, sum(correct) / total, sum(correct) / total, total
          FROM classes GROUP BY total
UNION ALL SELECT 'macro avg', 'all', avg(p), avg(r), avg(f1), total FROM classes GROUP BY total
UNION ALL SELECT 'weighted avg', 'all', sum(p * support) / total, sum(r * support) / total,
                 sum(f1 * support) / total, total
          FROM classes GROUP BY total
