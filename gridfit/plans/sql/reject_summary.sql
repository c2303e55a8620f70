SELECT coalesce(error, 'VALID') AS outcome, count(*)::BIGINT AS n_mazes, sum(length)::BIGINT AS total_bytes
FROM {{file_outcomes}} o
WHERE (maze_id, modified_at) IN (SELECT (maze_id, max(modified_at)) FROM maze_files GROUP BY maze_id)
GROUP BY ALL
