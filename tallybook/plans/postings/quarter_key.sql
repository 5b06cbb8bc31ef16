SELECT trx_id, trx_dt, quarter
FROM postings
