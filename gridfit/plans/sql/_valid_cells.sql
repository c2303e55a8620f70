-- Cells of valid mazes below width*height, with width, height and n_cells.
SELECT c.*, v.width, v.height, v.area AS n_cells
FROM maze_cells c JOIN {{maze_verdicts}} v USING (maze_id)
WHERE v.valid AND c.pos < v.area
