SELECT report, trx_iso_cntry_cd, dist_id, bal_type_id, round_even(sum(amount), 2)::VARCHAR AS total
FROM postings
JOIN (
    VALUES (TIMESTAMP '2018-10-01 06:00:00', 'BAL_last_QUARTER-2018Q3_10.01.2018-060000.000'),
           (TIMESTAMP '2018-11-15 06:00:00', 'BAL_last_QUARTER-2018Q3_11.15.2018-060000.000')
) runs(run_at, report) ON loaded_at < run_at
WHERE quarter = '2018Q3'
GROUP BY ALL
