SELECT quarter AS period, trx_iso_cntry_cd, dist_id, bal_type_id, round_even(sum(amount), 2)::VARCHAR AS total
FROM postings
WHERE quarter = '2018Q3'
GROUP BY ALL
