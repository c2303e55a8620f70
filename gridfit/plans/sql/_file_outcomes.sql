-- Outcome of every distinct file version: header errors, empty body, bad role, then the
-- grid checks of the cell validator run on the decoded cells of each version.
WITH c AS (SELECT * FROM {{file_cells}} c0),
s AS (SELECT maze_id, modified_at, count(*) AS n_cells, bool_or(role > 7) AS bad_role,
             max(col_idx) + 1 AS width, max(row_idx) + 1 AS height,
             count(*) FILTER (WHERE role = 3) AS n_e, count(*) FILTER (WHERE role = 4) AS n_x
      FROM c GROUP BY maze_id, modified_at),
g AS (SELECT c.maze_id, c.modified_at,
             bool_or(c.row_idx <> c.pos // s.width OR c.col_idx <> c.pos % s.width) AS bad_grid
      FROM c JOIN s USING (maze_id, modified_at) GROUP BY c.maze_id, c.modified_at)
SELECT f.maze_id, f.modified_at, f.length,
  CASE WHEN f.error IS NOT NULL THEN f.error WHEN s.n_cells IS NULL THEN 'EMPTY_MAZE'
       WHEN s.bad_role THEN 'BAD_ROLE' WHEN g.bad_grid THEN 'BAD_ROW'
       WHEN s.width * s.height > s.n_cells THEN 'MISSING_CELL'
       WHEN s.n_e <> 1 THEN 'ENTRANCE_COUNT' WHEN s.n_x <> 1 THEN 'EXIT_COUNT' END AS error,
  s.n_cells::BIGINT AS n_cells, s.width, s.height
FROM {{file_rows}} f LEFT JOIN s USING (maze_id, modified_at) LEFT JOIN g USING (maze_id, modified_at)
