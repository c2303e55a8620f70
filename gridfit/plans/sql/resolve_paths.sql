SELECT path_id, step, maze_id, cell_idx, row_idx, col_idx, role FROM {{resolved}} x
