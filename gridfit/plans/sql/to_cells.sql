SELECT maze_id, cell_idx AS pos, cell_idx, row_idx, col_idx, border, coalesce(role, 0) AS role FROM maze_cells
