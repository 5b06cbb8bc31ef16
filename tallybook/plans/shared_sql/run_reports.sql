-- Every report that a valid run asks for, with its months and the name of its folder.
SELECT run_id, route, output_dir, period, lo_month, hi_month,
       printf('%s_%s_%s-%s_%s', coalesce(name_prefix, 'BAL'), replace(route, 'range', 'Range'), upper(freq), period,
              strftime(started_at, '%m.%d.%Y-%H%M%S.%g')) AS report
FROM checked_runs
JOIN (
    SELECT run_id, freq,
           CASE freq WHEN 'month' THEN printf('%04dM%02d', year(day), month(day))
                     ELSE printf('%04dQ%d', year(day), quarter(day)) END AS period,
           CASE route WHEN 'upto' THEN 0 ELSE year(day) * 12 + month(day) - 1 END AS lo_month,
           year(day) * 12 + month(day) + CASE freq WHEN 'month' THEN -1 ELSE 1 END AS hi_month
    FROM (
        SELECT run_id, route, lower(run_freq) AS freq, date_trunc(freq, date_trunc(freq, started_at) - INTERVAL 1 DAY) AS day
        FROM checked_runs
        WHERE route IN ('last', 'upto')
        UNION
        SELECT run_id, route, lower(run_freq) AS freq, date_trunc(freq, trx_date)
        FROM checked_runs
        JOIN postings ON route = 'all' AND trx_date IS NOT NULL
    )
    UNION
    SELECT run_id, freq, period, lo_month, hi_month
    FROM checked_runs
    JOIN range_windows ON kind = 'run' AND owner = run_id AND route = 'range'
) USING (run_id)
