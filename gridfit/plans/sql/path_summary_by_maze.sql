SELECT p.maze_id, p.n_paths, p.n_valid, p.n_invalid, p.mean_waypoints, m.valid AS maze_valid
FROM (SELECT maze_id, count(*)::BIGINT AS n_paths, count(*) FILTER (WHERE error IS NULL)::BIGINT AS n_valid,
             count(*) FILTER (WHERE error IS NOT NULL)::BIGINT AS n_invalid,
             avg(n_waypoints) FILTER (WHERE error IS NULL) AS mean_waypoints
      FROM {{path_verdicts}} v GROUP BY maze_id) p
LEFT JOIN {{maze_verdicts}} m USING (maze_id)
