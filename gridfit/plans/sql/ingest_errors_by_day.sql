SELECT CAST(modified_at AS DATE) AS day, coalesce(error, 'VALID') AS outcome, count(*)::BIGINT AS n_files
FROM {{file_outcomes}} o GROUP BY ALL
