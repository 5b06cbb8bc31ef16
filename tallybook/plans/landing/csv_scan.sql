SELECT file_path, trx_dt, trx_iso_cntry_cd, dist_id, bal_type_id, bal_amt
FROM delivered_ledger
