SELECT row_number() OVER (ORDER BY trx_iso_cntry_cd NULLS FIRST, bal_type_id NULLS FIRST, dist_id NULLS FIRST) AS line_no,
       trx_iso_cntry_cd, dist_id, bal_type_id, round_even(sum(amount), 2)::VARCHAR AS total
FROM postings
WHERE trx_date <= DATE '2018-09-30'
GROUP BY trx_iso_cntry_cd, dist_id, bal_type_id
