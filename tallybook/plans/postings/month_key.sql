SELECT trx_id, trx_dt, month
FROM postings
