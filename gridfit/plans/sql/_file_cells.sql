-- One row per decoded body byte of every well-formed file row.
SELECT f.maze_id, f.modified_at, i AS pos, i AS cell_idx, i // f.width AS row_idx, i % f.width AS col_idx,
       b % 16 AS border, b // 16 AS role
FROM (SELECT *, least(width::HUGEINT * height, body_bytes)::BIGINT AS n FROM {{file_rows}} r
      WHERE error IS NULL AND width > 0 AND height > 0) f,
     LATERAL (SELECT i, ('0x' || substr(f.h, 27 + 2 * i, 2))::INTEGER AS b FROM range(0, f.n) t(i))
