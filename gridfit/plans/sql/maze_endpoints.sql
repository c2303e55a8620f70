WITH e AS (SELECT maze_id, pos, row_idx, col_idx,
             row_number() OVER (PARTITION BY maze_id ORDER BY pos, row_idx, col_idx) AS rn
           FROM maze_cells WHERE role = 3),
     x AS (SELECT maze_id, pos, row_idx, col_idx,
             row_number() OVER (PARTITION BY maze_id ORDER BY pos, row_idx, col_idx) AS rn
           FROM maze_cells WHERE role = 4)
SELECT m.maze_id, e.pos AS entrance_pos, e.row_idx AS entrance_row, e.col_idx AS entrance_col,
       x.pos AS exit_pos, x.row_idx AS exit_row, x.col_idx AS exit_col
FROM (SELECT DISTINCT maze_id FROM maze_cells) m
LEFT JOIN e ON e.maze_id = m.maze_id AND e.rn = 1
LEFT JOIN x ON x.maze_id = m.maze_id AND x.rn = 1
