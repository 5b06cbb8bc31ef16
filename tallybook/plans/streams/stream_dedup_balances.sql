SELECT trx_iso_cntry_cd, dist_id, bal_type_id, count(*) AS posting_count, sum(amount) AS exact_total
FROM (
    SELECT *
    FROM postings
    QUALIFY trx_id IS NULL OR row_number() OVER (PARTITION BY trx_id, trx_dt, trx_iso_cntry_cd, dist_id, bal_type_id, bal_amt) = 1
)
GROUP BY ALL
