WITH l AS (SELECT *, iteration // 100 AS block FROM {{log}} x),
b AS (SELECT run_id, block::INTEGER AS block, count(*)::BIGINT AS n, avg(loss) FILTER (WHERE isfinite(loss)) AS mean_loss,
             count(*) FILTER (WHERE NOT isfinite(loss))::BIGINT AS n_nonfinite, max(iteration) AS last_it
      FROM l GROUP BY run_id, block),
e AS (SELECT b.run_id, b.block, u.j, avg(u.v) AS m
      FROM b JOIN (SELECT run_id, iteration, unnest(theta) AS v, generate_subscripts(theta, 1) AS j FROM {{log}} y) u
        ON u.run_id = b.run_id AND u.iteration <= b.last_it
      GROUP BY b.run_id, b.block, u.j)
SELECT b.run_id, b.block, b.n, b.mean_loss, b.n_nonfinite,
       (SELECT list(e.m ORDER BY e.j) FROM e WHERE e.run_id = b.run_id AND e.block = b.block) AS mean_theta
FROM b
