SELECT trx_id, trx_dt, trx_date
FROM postings
