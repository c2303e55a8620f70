SELECT maze_id, pos, cell_idx, row_idx, col_idx, border, role FROM maze_cells WHERE border IN (5, 6, 9, 10)
