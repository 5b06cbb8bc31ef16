-- Every run with the first thing that is wrong with its options, or else its route.
SELECT *,
       CASE WHEN input_path IS NULL OR output_dir IS NULL THEN 'missing_path'
            WHEN lower(run_mode) NOT IN ('last', 'upto', 'all') OR (run_mode IS NULL AND range_expr IS NULL) THEN 'invalid_mode'
            WHEN lower(run_freq) NOT IN ('month', 'quarter') OR (run_freq IS NULL AND range_expr IS NULL) THEN 'invalid_freq'
            WHEN range_expr IS NOT NULL AND NOT has_item THEN 'empty_range'
            ELSE 'ok' END AS status,
       CASE WHEN status <> 'ok' THEN NULL WHEN range_expr IS NOT NULL THEN 'range' ELSE lower(run_mode) END AS route
FROM (
    SELECT *, run_id IN (SELECT owner FROM range_items WHERE kind = 'run' AND status = 'ok') AS has_item
    FROM report_runs
)
