-- Every version is judged by itself: each maze has the cells of its newest valid one.
WITH chosen AS (SELECT maze_id, max(modified_at) AS modified_at FROM {{file_outcomes}} x
                WHERE error IS NULL GROUP BY maze_id)
SELECT c.maze_id, c.pos, c.cell_idx, c.row_idx, c.col_idx, CAST(c.border AS INTEGER) AS border,
       CAST(c.role AS INTEGER) AS role, c.modified_at
FROM {{file_cells}} c JOIN chosen USING (maze_id, modified_at)
