SELECT period, trx_iso_cntry_cd, dist_id, bal_type_id,
       coalesce(sum(amount) FILTER (period = month), 0) AS regular_sum,
       coalesce(sum(amount) FILTER (period <> month), 0) AS adjustment_sum,
       count(*) FILTER (period <> month) AS adjustment_rows
FROM (
    SELECT *, greatest(month, strftime(loaded_at - INTERVAL 5 DAY, '%YM%m')) AS period
    FROM postings
    WHERE trx_date IS NOT NULL
)
GROUP BY ALL
