-- After every waypoint has arrived, the streamed verdicts equal the batch verdicts.
SELECT path_id, maze_id, n_waypoints, error IS NULL AS valid, error FROM {{path_verdicts}} v
