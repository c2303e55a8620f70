SELECT CAST(first_seen AS DATE) AS day, coalesce(error, 'VALID') AS outcome, count(*)::BIGINT AS n_paths
FROM {{path_verdicts}} v GROUP BY ALL
