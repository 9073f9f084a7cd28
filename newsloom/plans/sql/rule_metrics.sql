SELECT count(*) AS n_rows, count(*) FILTER (actual = predicted) AS n_correct, n_correct / nullif(n_rows, 0) AS accuracy,
       round_even(1000 * n_correct / nullif(n_rows, 0), 0) / 1000 AS accuracy_rounded,
       coalesce(list(DISTINCT actual ORDER BY actual), []) AS classes
FROM rule_predictions
