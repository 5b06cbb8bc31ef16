SELECT '2018M10' AS period, trx_iso_cntry_cd, dist_id, bal_type_id, round_even(sum(amount), 2)::VARCHAR AS total
FROM delivered_postings
WHERE trx_date <= DATE '2018-10-31'
GROUP BY ALL
