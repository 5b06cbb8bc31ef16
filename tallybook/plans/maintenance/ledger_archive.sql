SELECT 'brought_forward' AS row_kind, NULL::BIGINT AS trx_id, DATE '2017-12-31' AS trx_date,
       trx_iso_cntry_cd, dist_id, bal_type_id, sum(amount) AS amount
FROM postings p
WHERE p.trx_date <= DATE '2017-12-31'
GROUP BY trx_iso_cntry_cd, dist_id, bal_type_id
UNION ALL
SELECT 'posting', trx_id, trx_date, trx_iso_cntry_cd, dist_id, bal_type_id, amount
FROM postings
WHERE trx_date IS NULL OR trx_date > DATE '2017-12-31'
