-- A month that gets no new edition has not changed, so its newest edition always shows what the run before found.
SELECT period, run_at, count(*) AS line_count, count(*) FILTER (is_changed) AS changed_lines,
       coalesce(sum(total), 0)::DECIMAL(38, 2) AS sum_of_totals
FROM (
    SELECT *, lag(run_at) OVER line IS NULL OR lag(total) OVER line IS DISTINCT FROM total AS is_changed
    FROM (
        SELECT month AS period, run_at, trx_iso_cntry_cd, dist_id, bal_type_id, round_even(sum(amount), 2) AS total
        FROM postings
        JOIN (SELECT unnest(['2018-11-01 06:00:00', '2018-11-02 06:00:00', '2018-11-15 06:00:00'])::TIMESTAMP AS run_at) ON loaded_at < run_at
        WHERE trx_date IS NOT NULL
        GROUP BY ALL
    )
    WINDOW line AS (PARTITION BY period, trx_iso_cntry_cd, dist_id, bal_type_id ORDER BY run_at)
)
GROUP BY ALL
HAVING changed_lines > 0
