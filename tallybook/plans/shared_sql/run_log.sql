-- The number of lines in each of those reports, and the sum of their rounded totals.
SELECT run_id, route, period, report, count(total) AS line_count, coalesce(sum(total), 0) AS sum_of_totals
FROM run_reports
LEFT JOIN (
    SELECT run_id, period, round_even(coalesce(sum(amount), 0), 2) AS total
    FROM run_reports
    JOIN postings ON month_index BETWEEN lo_month AND hi_month
    GROUP BY run_id, period, trx_iso_cntry_cd, dist_id, bal_type_id
) USING (run_id, period)
GROUP BY ALL
