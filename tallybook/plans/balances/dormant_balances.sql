SELECT trx_iso_cntry_cd, dist_id, bal_type_id,
       sum(amount) AS closing, max(trx_date) AS last_date, (DATE '2018-10-31' - max(trx_date))::INT AS idle_days
FROM postings
WHERE trx_date <= DATE '2018-10-31'
GROUP BY ALL
HAVING closing <> 0 AND last_date < DATE '2017-11-01'
