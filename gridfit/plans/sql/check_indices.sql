SELECT maze_id, count(*)::BIGINT AS n_rows, bool_and(pos = k AND cell_idx = k) AS ok
FROM (SELECT maze_id, pos, cell_idx, row_number() OVER (PARTITION BY maze_id ORDER BY pos, cell_idx) - 1 AS k
      FROM maze_cells) GROUP BY maze_id
