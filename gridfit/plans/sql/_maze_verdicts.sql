-- Per maze: facts and the first failing check, following the rules literally:
-- index order by row_number over pos, grid positions enumerated (bounded by n + 1,
-- since every position from n on is missing once the indices are 0..n-1).
WITH base AS (
  SELECT maze_id, count(*) AS n,
    bool_or(border IS NULL OR role IS NULL OR border < 0 OR border > 15 OR role < 0 OR role > 7
            OR pos < 0 OR cell_idx < 0 OR row_idx < 0 OR col_idx < 0) AS bad,
    max(col_idx) + 1 AS width, max(row_idx) + 1 AS height,
    count(*) FILTER (WHERE role = 3) AS n_e, count(*) FILTER (WHERE role = 4) AS n_x
  FROM maze_cells GROUP BY maze_id),
ranked AS (
  SELECT maze_id, pos, cell_idx,
         row_number() OVER (PARTITION BY maze_id ORDER BY pos, cell_idx) - 1 AS k
  FROM maze_cells),
idx AS (
  SELECT maze_id, bool_and(pos = k AND cell_idx = k) AS index_ok FROM ranked GROUP BY maze_id),
m AS (
  SELECT b.*, i.index_ok, b.width::HUGEINT * b.height AS area FROM base b JOIN idx i USING (maze_id)),
grid AS (
  SELECT m.maze_id, p.p, c.row_idx, c.col_idx, m.width
  FROM m, LATERAL range(0, CAST(least(m.area, m.n + 1) AS BIGINT)) AS p(p)
  LEFT JOIN maze_cells c ON c.maze_id = m.maze_id AND c.pos = p.p
  WHERE m.index_ok AND NOT m.bad),
fails AS (
  SELECT maze_id, p,
    CASE WHEN row_idx IS NULL THEN 'MISSING_CELL'
         WHEN row_idx <> p // width THEN 'BAD_ROW'
         WHEN col_idx <> p % width THEN 'BAD_COLUMN' END AS err
  FROM grid),
first_fail AS (
  SELECT maze_id, min(p) AS gpos, arg_min(err, p) AS gerr FROM fails WHERE err IS NOT NULL GROUP BY maze_id)
SELECT m.maze_id, m.n, m.width, m.height, CAST(m.area AS BIGINT) AS area,
  CASE WHEN m.bad THEN 'BAD_VALUE' WHEN NOT m.index_ok THEN 'BAD_INDEX'
       WHEN f.gpos IS NOT NULL THEN f.gerr
       WHEN m.n_e <> 1 THEN 'ENTRANCE_COUNT' WHEN m.n_x <> 1 THEN 'EXIT_COUNT' END AS error,
  CASE WHEN m.bad OR NOT m.index_ok THEN NULL ELSE f.gpos END AS bad_pos,
  CASE WHEN m.bad OR NOT m.index_ok THEN NULL ELSE CAST(greatest(0, m.n - m.area) AS BIGINT) END AS surplus_cells,
  (NOT m.bad AND m.index_ok AND f.gpos IS NULL AND m.n_e = 1 AND m.n_x = 1) AS valid
FROM m LEFT JOIN first_fail f USING (maze_id)
