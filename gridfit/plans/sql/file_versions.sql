SELECT maze_id, modified_at, version::INTEGER AS version, n_versions::INTEGER AS n_versions,
       CASE WHEN version > 1 THEN content IS DISTINCT FROM prev END AS changed, version = n_versions AS is_current
FROM (SELECT maze_id, modified_at, content,
             row_number() OVER (PARTITION BY maze_id ORDER BY modified_at) AS version,
             count(*) OVER (PARTITION BY maze_id) AS n_versions,
             lag(content) OVER (PARTITION BY maze_id ORDER BY modified_at) AS prev
      FROM (SELECT DISTINCT ON (maze_id, modified_at) * FROM maze_files))
