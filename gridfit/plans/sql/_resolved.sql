-- Waypoints (distinct path_id, step, cell_idx) with the matching cell of smallest pos.
WITH wp AS (SELECT path_id, step, cell_idx, min(maze_id) AS maze_id, min(submitted_at) AS submitted_at
            FROM routes GROUP BY path_id, step, cell_idx),
ci AS (SELECT maze_id, cell_idx, arg_min(row_idx, pos) AS row_idx, arg_min(col_idx, pos) AS col_idx,
              arg_min(role, pos) AS role
       FROM maze_cells GROUP BY maze_id, cell_idx)
SELECT wp.path_id, wp.step, wp.maze_id, wp.cell_idx, ci.row_idx, ci.col_idx, ci.role, wp.submitted_at
FROM wp LEFT JOIN ci ON ci.maze_id = wp.maze_id AND ci.cell_idx = wp.cell_idx
