WITH c AS (SELECT * FROM {{valid_cells}} vc),
e AS (SELECT a.maze_id, ((a.border & 8) <> 0) <> ((b.border & 4) <> 0) AS differ
      FROM c a JOIN c b ON b.maze_id = a.maze_id AND b.pos = a.pos + 1 WHERE a.col_idx < a.width - 1
      UNION ALL
      SELECT a.maze_id, ((a.border & 2) <> 0) <> ((b.border & 1) <> 0)
      FROM c a JOIN c b ON b.maze_id = a.maze_id AND b.pos = a.pos + a.width)
SELECT maze_id, count(*)::BIGINT AS shared_edges, count(*) FILTER (WHERE differ)::BIGINT AS disagreements
FROM e GROUP BY maze_id
