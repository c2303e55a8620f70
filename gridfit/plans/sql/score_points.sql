SELECT p.row_id, s.set_id, list_dot_product(p.features, s.theta) AS prediction,
       p.label - list_dot_product(p.features, s.theta) AS residual
FROM {{usable_points}} p, {{sets}} s
