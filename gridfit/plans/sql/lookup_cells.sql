WITH req AS (SELECT DISTINCT maze_id, cell_idx AS k FROM routes WHERE cell_idx IS NOT NULL),
n AS (SELECT maze_id, count(*) AS n FROM maze_cells GROUP BY maze_id),
t AS (SELECT r.maze_id, r.k, CASE WHEN r.k >= 0 THEN r.k ELSE coalesce(n.n, 0) + r.k END AS pos
      FROM req r LEFT JOIN n USING (maze_id)),
c AS (SELECT maze_id, pos, arg_min(row_idx, cell_idx) AS row_idx, arg_min(col_idx, cell_idx) AS col_idx,
             arg_min(border, cell_idx) AS border, arg_min(role, cell_idx) AS role
      FROM maze_cells GROUP BY maze_id, pos)
SELECT t.maze_id, t.k, t.pos, c.row_idx, c.col_idx, c.border, c.role
FROM t LEFT JOIN c ON c.maze_id = t.maze_id AND c.pos = t.pos
