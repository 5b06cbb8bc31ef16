SELECT trx_id, trx_date, trx_iso_cntry_cd, dist_id, bal_type_id, amount
FROM postings
WHERE month = '2018M10'
