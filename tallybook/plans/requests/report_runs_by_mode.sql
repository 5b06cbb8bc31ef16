SELECT run_id, period, report, line_count, sum_of_totals
FROM run_log
WHERE route <> 'range'
