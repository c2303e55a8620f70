SELECT maze_id, width, height, n_cells,
  count(*) FILTER (WHERE border IN (5, 6, 9, 10))::BIGINT AS corners,
  count(*) FILTER (WHERE border IN (7, 11, 13, 14))::BIGINT AS dead_ends,
  count(*) FILTER (WHERE border IN (0, 1, 2, 4, 8))::BIGINT AS intersections
FROM {{valid_cells}} vc GROUP BY maze_id, width, height, n_cells
