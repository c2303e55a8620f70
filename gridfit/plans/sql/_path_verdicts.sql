WITH r AS (SELECT *, row_number() OVER (PARTITION BY path_id ORDER BY step, cell_idx NULLS FIRST) AS rn,
                  count(*) OVER (PARTITION BY path_id) AS n,
                  lag(row_idx) OVER (PARTITION BY path_id ORDER BY step, cell_idx NULLS FIRST) AS prow,
                  lag(col_idx) OVER (PARTITION BY path_id ORDER BY step, cell_idx NULLS FIRST) AS pcol
           FROM {{resolved}} x),
p AS (SELECT path_id, min(maze_id) AS maze_id, count(*) AS n_waypoints,
             bool_or(row_idx IS NULL) AS unknown,
             max(CASE WHEN rn = 1 THEN role END) AS first_role,
             max(CASE WHEN rn = n THEN role END) AS last_role,
             bool_and(rn = 1 OR row_idx = prow OR col_idx = pcol) AS aligned,
             min(submitted_at) AS first_seen
      FROM r GROUP BY path_id)
SELECT path_id, maze_id, n_waypoints::BIGINT AS n_waypoints, first_seen,
  CASE WHEN unknown THEN 'UNKNOWN_CELL' WHEN first_role IS DISTINCT FROM 3 THEN 'BAD_START'
       WHEN last_role IS DISTINCT FROM 4 THEN 'BAD_END' WHEN NOT aligned THEN 'NOT_ALIGNED' END AS error
FROM p
