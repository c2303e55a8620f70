SELECT maze_id, pos, packed, packed % 16 AS border, packed // 16 AS role, packed // 16 <= 7 AS ok
FROM (SELECT maze_id, pos, CAST((role * 16 + border) % 256 AS INTEGER) AS packed FROM maze_cells
      WHERE border >= 0 AND role >= 0)
