SELECT run_id, output_dir, period, report
FROM run_reports
