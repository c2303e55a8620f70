SELECT maze_id, width * 50 AS canvas_width, height * 50 AS canvas_height FROM {{maze_verdicts}} v WHERE valid
