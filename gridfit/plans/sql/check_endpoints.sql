SELECT maze_id, n_entrances, n_exits, n_entrances = 1 AND n_exits = 1 AS ok FROM (
  SELECT maze_id, count(*) FILTER (WHERE role = 3)::BIGINT AS n_entrances,
         count(*) FILTER (WHERE role = 4)::BIGINT AS n_exits FROM maze_cells GROUP BY maze_id)
