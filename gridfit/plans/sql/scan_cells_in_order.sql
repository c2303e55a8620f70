SELECT row_number() OVER (
           ORDER BY maze_id NULLS FIRST, pos NULLS FIRST, cell_idx NULLS FIRST, row_idx NULLS FIRST,
                    col_idx NULLS FIRST, border NULLS FIRST, role NULLS FIRST) - 1 AS seq,
       maze_id, pos, cell_idx, row_idx, col_idx, border, role
FROM maze_cells
