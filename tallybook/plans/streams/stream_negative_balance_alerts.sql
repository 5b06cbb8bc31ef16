SELECT trx_iso_cntry_cd, dist_id, bal_type_id, loaded_at, balance_after - step AS balance_before, balance_after
FROM (
    SELECT trx_iso_cntry_cd, dist_id, bal_type_id, loaded_at, coalesce(sum(amount), 0) AS step,
           sum(step) OVER (PARTITION BY trx_iso_cntry_cd, dist_id, bal_type_id ORDER BY loaded_at) AS balance_after
    FROM postings
    GROUP BY trx_iso_cntry_cd, dist_id, bal_type_id, loaded_at
)
WHERE balance_before >= 0 AND balance_after < 0
