SELECT maze_id, pos, role,
  CASE role WHEN 3 THEN 'ENTRANCE' WHEN 4 THEN 'EXIT' WHEN 6 THEN 'REWARD' END AS role_name
FROM maze_cells WHERE role IN (3, 4, 6)
