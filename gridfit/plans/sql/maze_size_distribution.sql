SELECT width, height, count(*)::BIGINT AS n_mazes, sum(area)::BIGINT AS total_cells
FROM {{maze_verdicts}} v WHERE valid GROUP BY width, height
