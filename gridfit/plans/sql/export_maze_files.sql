SELECT e.maze_id, v.width, v.height, e.length AS content_bytes, upper(hex(e.content)) AS content_hex
FROM {{encode}} e JOIN {{maze_verdicts}} v USING (maze_id)
