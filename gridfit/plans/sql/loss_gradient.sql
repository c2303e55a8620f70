WITH r AS (SELECT s.set_id, p.features, p.label - list_dot_product(p.features, s.theta) AS res
           FROM {{usable_points}} p, {{sets}} s)
SELECT set_id, d.dim::INTEGER AS dim, sum(-2 * res * features[d.dim + 1]) AS gradient
FROM r, range(0, 4) d(dim) GROUP BY set_id, d.dim
