SELECT quarter AS period, trx_iso_cntry_cd, dist_id, bal_type_id, round_even(sum(amount), 2)::VARCHAR AS total
FROM delivered_postings
WHERE ready AND trx_date IS NOT NULL
GROUP BY ALL
