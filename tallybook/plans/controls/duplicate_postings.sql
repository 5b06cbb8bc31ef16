SELECT trx_id, count(*) AS copies, count(*) FILTER (copy_no = 1) AS variants,
       coalesce(sum(amount) FILTER (copy_no > 1), 0) AS excess_amount,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY trx_id, trx_dt, trx_iso_cntry_cd, dist_id, bal_type_id, bal_amt) AS copy_no
    FROM postings
    WHERE trx_id IS NOT NULL
)
GROUP BY ALL
HAVING copies > 1
