SELECT quarter AS period, trx_iso_cntry_cd, dist_id, bal_type_id, round_even(sum(amount), 2)::VARCHAR AS total
FROM postings
WHERE quarter = '2017Q1'
GROUP BY ALL
UNION ALL
SELECT month AS period, trx_iso_cntry_cd, dist_id, bal_type_id, round_even(sum(amount), 2)::VARCHAR AS total
FROM postings
WHERE month BETWEEN '2017M01' AND '2018M03'
GROUP BY ALL
UNION ALL
SELECT '2018M04..2018M06' AS period, trx_iso_cntry_cd, dist_id, bal_type_id, round_even(sum(amount), 2)::VARCHAR AS total
FROM postings
WHERE quarter = '2018Q2'
GROUP BY ALL
