WITH r AS (SELECT p.grp, p.weight, s.set_id, p.label - list_dot_product(p.features, s.theta) AS res
           FROM {{usable_points}} p, {{sets}} s)
SELECT set_id, grp, sum(res * res) AS loss, sum(weight * res * res) AS weighted_loss, count(*)::BIGINT AS n
FROM r GROUP BY GROUPING SETS ((set_id, grp), (set_id))
