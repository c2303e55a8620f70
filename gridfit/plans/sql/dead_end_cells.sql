SELECT maze_id, pos, cell_idx, row_idx, col_idx, border, role FROM maze_cells
WHERE border BETWEEN 0 AND 15 AND bit_count(border) = 3
