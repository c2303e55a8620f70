WITH r AS (SELECT s.set_id, s.theta, p.features, p.label - list_dot_product(p.features, s.theta) AS res
           FROM {{usable_points}} p, {{sets}} s),
g AS (SELECT set_id, theta, [sum(-2 * res * features[1]), sum(-2 * res * features[2]),
                             sum(-2 * res * features[3]), sum(-2 * res * features[4])] AS g
      FROM r GROUP BY set_id, theta),
q AS (SELECT g.set_id, g.theta, g.g, list_dot_product(g.g, g.g) AS gg,
             sum(list_dot_product(p.features, g.g) ^ 2) AS q
      FROM g, {{usable_points}} p GROUP BY g.set_id, g.theta, g.g),
a AS (SELECT set_id, theta, g, CASE WHEN gg = 0 THEN 0.0 ELSE gg / (2 * q) END AS alpha FROM q)
SELECT a.set_id, a.alpha,
       sum((p.label - list_dot_product(p.features, list_transform(list_zip(a.theta, a.g), lambda z: z[1] - a.alpha * z[2]))) ^ 2) AS loss
FROM a, {{usable_points}} p GROUP BY a.set_id, a.alpha
