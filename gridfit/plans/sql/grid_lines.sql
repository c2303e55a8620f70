SELECT maze_id, 'h' AS axis, i, 0.0 AS x1, i * 50.0 AS y1, width * 50.0 AS x2, i * 50.0 AS y2
FROM {{maze_verdicts}} v, LATERAL range(0, height + 1) t(i) WHERE valid
UNION ALL
SELECT maze_id, 'v', i, i * 50.0, 0.0, i * 50.0, height * 50.0
FROM {{maze_verdicts}} v, LATERAL range(0, width + 1) t(i) WHERE valid
