-- The ledger after all corrections.
SELECT trx_id, trx_dt, trx_iso_cntry_cd, dist_id, bal_type_id, bal_amt, 'ledger' AS origin
FROM ledger l
WHERE NOT EXISTS (SELECT 1 FROM winning_corrections w WHERE w.trx_id = l.trx_id)
UNION ALL
SELECT trx_id, trx_dt, trx_iso_cntry_cd, dist_id, bal_type_id, bal_amt,
       CASE WHEN EXISTS (SELECT 1 FROM ledger l WHERE l.trx_id = w.trx_id) THEN 'updated' ELSE 'inserted' END
FROM winning_corrections w
WHERE change_kind = 'U'
