SELECT trx_iso_cntry_cd, dist_id, bal_type_id,
       sum(balance) AS balance_days, sum(balance)::DOUBLE / 92 AS average_balance,
       min(balance) AS lowest, max(balance) AS highest
FROM (
    SELECT trx_iso_cntry_cd, dist_id, bal_type_id, day, coalesce(sum(amount) FILTER (trx_date <= day), 0) AS balance
    FROM postings, generate_series(DATE '2018-07-01', DATE '2018-09-30', INTERVAL 1 DAY) days(day)
    WHERE quarter <= '2018Q3'
    GROUP BY ALL
)
GROUP BY ALL
