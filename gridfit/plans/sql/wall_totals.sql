SELECT maze_id, sum(bit_count(border))::BIGINT AS walls,
  count(*) FILTER (WHERE border & 1 <> 0)::BIGINT AS tops,
  count(*) FILTER (WHERE border & 2 <> 0)::BIGINT AS bottoms,
  count(*) FILTER (WHERE border & 4 <> 0)::BIGINT AS lefts,
  count(*) FILTER (WHERE border & 8 <> 0)::BIGINT AS rights
FROM maze_cells WHERE border BETWEEN 0 AND 15 GROUP BY maze_id
