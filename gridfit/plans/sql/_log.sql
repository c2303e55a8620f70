SELECT DISTINCT ON (run_id, iteration) * FROM fit_log
