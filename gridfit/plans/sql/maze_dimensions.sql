SELECT maze_id, max(col_idx) + 1 AS width, max(row_idx) + 1 AS height, count(*)::BIGINT AS n_cells
FROM maze_cells GROUP BY maze_id
