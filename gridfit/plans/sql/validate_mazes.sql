SELECT maze_id, valid, error, bad_pos, surplus_cells FROM {{maze_verdicts}} v
