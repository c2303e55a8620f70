SELECT maze_id, pos, border, (border & 1) <> 0 AS has_top, (border & 2) <> 0 AS has_bottom,
       (border & 4) <> 0 AS has_left, (border & 8) <> 0 AS has_right
FROM maze_cells
