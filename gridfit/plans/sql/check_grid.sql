-- Enumerates the grid positions of each maze, bounded by the largest position present
-- plus two (every later position is missing too, so the first failure lies below).
WITH d AS (
  SELECT maze_id, max(col_idx) + 1 AS width, max(row_idx) + 1 AS height, max(pos) AS max_pos
  FROM maze_cells GROUP BY maze_id),
atp AS (
  SELECT maze_id, pos, arg_min(row_idx, (cell_idx, row_idx, col_idx)) AS row_idx,
         arg_min(col_idx, (cell_idx, row_idx, col_idx)) AS col_idx
  FROM maze_cells GROUP BY maze_id, pos),
grid AS (
  SELECT d.maze_id, d.width, p.p, atp.row_idx, atp.col_idx
  FROM d, LATERAL range(0, CAST(greatest(0, least(d.width::HUGEINT * d.height, greatest(d.max_pos, -1) + 2)) AS BIGINT)) AS p(p)
  LEFT JOIN atp ON atp.maze_id = d.maze_id AND atp.pos = p.p
  WHERE d.width > 0 AND d.height > 0),
fails AS (
  SELECT maze_id, p, CASE WHEN row_idx IS NULL THEN 'MISSING_CELL'
                          WHEN row_idx <> p // width THEN 'BAD_ROW'
                          WHEN col_idx <> p % width THEN 'BAD_COLUMN' END AS err
  FROM grid),
f AS (SELECT maze_id, min(p) AS bad_pos, arg_min(err, p) AS error FROM fails WHERE err IS NOT NULL GROUP BY maze_id)
SELECT d.maze_id, d.width, d.height, f.error, f.bad_pos FROM d LEFT JOIN f USING (maze_id)
