SELECT c.maze_id, c.pos, w.width,
  CASE WHEN c.pos >= 0 AND w.width > 0 THEN c.pos // w.width END AS expected_row,
  CASE WHEN c.pos >= 0 AND w.width > 0 THEN c.pos % w.width END AS expected_col
FROM maze_cells c JOIN (SELECT maze_id, max(col_idx) + 1 AS width FROM maze_cells GROUP BY maze_id) w USING (maze_id)
