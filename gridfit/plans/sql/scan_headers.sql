SELECT maze_id, modified_at, format_version, width, height, body_bytes, error FROM {{file_rows}} f
