SELECT trx_id, trx_dt, trx_iso_cntry_cd, dist_id, bal_type_id, bal_amt, origin
FROM corrected_ledger
