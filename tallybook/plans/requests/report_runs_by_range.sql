SELECT run_id, period, line_count, sum_of_totals
FROM run_log
WHERE route = 'range'
