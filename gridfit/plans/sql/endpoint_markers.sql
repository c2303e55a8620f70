SELECT c.maze_id, c.pos, c.col_idx * 50.0 AS x, c.row_idx * 50.0 AS y,
  CASE WHEN role = 3 THEN 'green' ELSE 'red' END AS fill, CASE WHEN role = 3 THEN 'E' ELSE 'X' END AS label,
  c.col_idx * 50.0 + 25.0 AS text_x, c.row_idx * 50.0 + 50.0 / 1.5 AS text_y
FROM maze_cells c JOIN {{maze_verdicts}} v USING (maze_id) WHERE v.valid AND c.role IN (3, 4)
