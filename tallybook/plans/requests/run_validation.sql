SELECT run_id, status, route
FROM checked_runs
