SELECT maze_id, modified_at, pos, cell_idx, row_idx, col_idx, CAST(border AS INTEGER) AS border,
       CAST(role AS INTEGER) AS role
FROM {{file_cells}} c
