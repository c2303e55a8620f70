SELECT maze_id, modified_at, error IS NULL AS valid, error, n_cells, width, height
FROM {{file_outcomes}} o
WHERE (maze_id, modified_at) IN (SELECT (maze_id, max(modified_at)) FROM maze_files GROUP BY maze_id)
