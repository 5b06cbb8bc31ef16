SELECT '2018Q3' AS period, trx_iso_cntry_cd, dist_id, bal_type_id, round_even(sum(amount), 2)::VARCHAR AS total
FROM postings
WHERE trx_date <= DATE '2018-09-30'
GROUP BY ALL
