SELECT maze_id, unhex('4D415A4501' || w || h || body) AS content, 13 + n_cells AS length FROM (
  SELECT maze_id, any_value(n_cells) AS n_cells,
    any_value(substr(lpad(to_hex(width), 8, '0'), 7, 2) || substr(lpad(to_hex(width), 8, '0'), 5, 2)
      || substr(lpad(to_hex(width), 8, '0'), 3, 2) || substr(lpad(to_hex(width), 8, '0'), 1, 2)) AS w,
    any_value(substr(lpad(to_hex(height), 8, '0'), 7, 2) || substr(lpad(to_hex(height), 8, '0'), 5, 2)
      || substr(lpad(to_hex(height), 8, '0'), 3, 2) || substr(lpad(to_hex(height), 8, '0'), 1, 2)) AS h,
    string_agg(lpad(to_hex(role * 16 + border), 2, '0'), '' ORDER BY pos) AS body
  FROM {{valid_cells}} vc GROUP BY maze_id)
