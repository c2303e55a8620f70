WITH lay AS (
  SELECT maze_id, width, height, string_agg(border || ':' || role, ',' ORDER BY pos) AS layout
  FROM {{valid_cells}} vc GROUP BY maze_id, width, height)
SELECT min(maze_id) AS representative, count(*)::BIGINT AS n_copies, width, height
FROM lay GROUP BY width, height, layout HAVING count(*) >= 2
