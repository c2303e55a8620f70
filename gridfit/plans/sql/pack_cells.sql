SELECT maze_id, pos, border, role, CAST(role * 16 + border AS INTEGER) AS packed FROM maze_cells
