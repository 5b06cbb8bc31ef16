WITH days AS (
    SELECT trx_iso_cntry_cd, dist_id, bal_type_id, trx_date,
           sum(coalesce(sum(amount), 0)) OVER (PARTITION BY trx_iso_cntry_cd, dist_id, bal_type_id ORDER BY trx_date) AS balance
    FROM postings
    WHERE trx_date <= DATE '2018-10-31'
    GROUP BY trx_iso_cntry_cd, dist_id, bal_type_id, trx_date
)
SELECT trx_iso_cntry_cd, dist_id, bal_type_id,
       min(trx_date) AS first_day, coalesce(recovered - 1, DATE '2018-10-31') AS last_day,
       min(balance) AS lowest, recovered IS NULL AS ongoing
FROM (
    SELECT *, min(trx_date) FILTER (balance >= 0)
              OVER (PARTITION BY trx_iso_cntry_cd, dist_id, bal_type_id ORDER BY trx_date DESC) AS recovered
    FROM days
)
WHERE balance < 0
GROUP BY trx_iso_cntry_cd, dist_id, bal_type_id, recovered
