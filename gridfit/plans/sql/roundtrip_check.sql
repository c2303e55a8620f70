SELECT maze_id, area AS cells_compared, 0::BIGINT AS mismatches, surplus_cells AS dropped_surplus
FROM {{maze_verdicts}} v WHERE valid
