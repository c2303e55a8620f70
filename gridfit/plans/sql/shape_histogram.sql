SELECT shape, role, count(*)::BIGINT AS n_cells, count(DISTINCT maze_id)::BIGINT AS n_mazes FROM (
  SELECT maze_id, role, CASE WHEN border IN (5, 6, 9, 10) THEN 'corner' WHEN border IN (7, 11, 13, 14) THEN 'dead_end'
    WHEN border IN (0, 1, 2, 4, 8) THEN 'intersection' WHEN border IN (3, 12, 15) THEN 'none' END AS shape
  FROM {{valid_cells}} vc) GROUP BY shape, role
