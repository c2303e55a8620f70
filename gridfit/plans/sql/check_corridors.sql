SELECT path_id, step, cell_idx,
  CASE WHEN rn = 1 THEN true WHEN row_idx IS NULL OR prow IS NULL THEN NULL
       ELSE row_idx = prow OR col_idx = pcol END AS aligned
FROM (SELECT *, row_number() OVER (PARTITION BY path_id ORDER BY step, cell_idx NULLS FIRST) AS rn,
             lag(row_idx) OVER (PARTITION BY path_id ORDER BY step, cell_idx NULLS FIRST) AS prow,
             lag(col_idx) OVER (PARTITION BY path_id ORDER BY step, cell_idx NULLS FIRST) AS pcol
      FROM {{resolved}} x)
