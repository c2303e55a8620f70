-- Distinct file rows with header fields parsed from the upper-case hex of the content.
SELECT maze_id, modified_at, length, h, octet_length(content) AS size,
  CASE WHEN octet_length(content) >= 5 THEN ('0x' || substr(h, 9, 2))::INTEGER END AS format_version,
  CASE WHEN octet_length(content) >= 13 THEN
    ('0x' || substr(h, 17, 2) || substr(h, 15, 2) || substr(h, 13, 2) || substr(h, 11, 2))::BIGINT END AS width,
  CASE WHEN octet_length(content) >= 13 THEN
    ('0x' || substr(h, 25, 2) || substr(h, 23, 2) || substr(h, 21, 2) || substr(h, 19, 2))::BIGINT END AS height,
  CASE WHEN octet_length(content) >= 13 THEN octet_length(content) - 13 END AS body_bytes,
  CASE WHEN substr(h, 1, 8) <> '4D415A45' THEN 'BAD_MAGIC'
       WHEN octet_length(content) < 13 THEN 'SHORT_HEADER'
       WHEN substr(h, 9, 2) <> '01' THEN 'BAD_VERSION' END AS error
FROM (SELECT DISTINCT ON (maze_id, modified_at) *, upper(hex(content)) AS h FROM maze_files)
