WITH a AS (SELECT run_id, count(*)::BIGINT AS n_iterations, max(iteration) AS last_iteration,
                  min(loss) FILTER (WHERE isfinite(loss)) AS best_loss, arg_max(loss, iteration) AS final_loss,
                  arg_min(loss, iteration) AS first_loss, bool_or(NOT isfinite(loss)) AS bad
           FROM {{log}} x GROUP BY run_id)
SELECT run_id, n_iterations, last_iteration, best_loss, final_loss,
  CASE WHEN bad OR final_loss > 1e6 * first_loss THEN 'diverged' WHEN final_loss < first_loss THEN 'converging'
       ELSE 'stalled' END AS outcome
FROM a
