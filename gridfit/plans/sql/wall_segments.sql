SELECT maze_id, pos, side, x1, y1, x2, y2 FROM (
  SELECT maze_id, pos, 'top' AS side, col_idx * 50.0 AS x1, row_idx * 50.0 AS y1, col_idx * 50.0 + 50 AS x2, row_idx * 50.0 AS y2 FROM {{valid_cells}} a WHERE border & 1 <> 0
  UNION ALL SELECT maze_id, pos, 'bottom', col_idx * 50.0, row_idx * 50.0 + 50, col_idx * 50.0 + 50, row_idx * 50.0 + 50 FROM {{valid_cells}} b WHERE border & 2 <> 0
  UNION ALL SELECT maze_id, pos, 'left', col_idx * 50.0, row_idx * 50.0, col_idx * 50.0, row_idx * 50.0 + 50 FROM {{valid_cells}} c WHERE border & 4 <> 0
  UNION ALL SELECT maze_id, pos, 'right', col_idx * 50.0 + 50, row_idx * 50.0, col_idx * 50.0 + 50, row_idx * 50.0 + 50 FROM {{valid_cells}} d WHERE border & 8 <> 0)
