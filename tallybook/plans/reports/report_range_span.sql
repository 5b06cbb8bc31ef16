SELECT '2016Q3..2017Q2' AS period, trx_iso_cntry_cd, dist_id, bal_type_id, round_even(sum(amount), 2)::VARCHAR AS total
FROM postings
WHERE trx_date BETWEEN DATE '2016-07-01' AND DATE '2017-06-30'
GROUP BY ALL
