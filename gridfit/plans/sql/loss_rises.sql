SELECT run_id, iteration, alpha, prev_loss, loss, CASE WHEN prev_loss <> 0 THEN loss / prev_loss END AS ratio
FROM (SELECT *, lag(loss) OVER (PARTITION BY run_id ORDER BY iteration) AS prev_loss FROM {{log}} x)
WHERE isfinite(loss) AND isfinite(prev_loss) AND loss > prev_loss
