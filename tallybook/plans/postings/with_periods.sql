SELECT trx_id, trx_dt, trx_date, month, quarter
FROM postings
