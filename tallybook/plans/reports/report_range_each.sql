SELECT month AS period, trx_iso_cntry_cd, dist_id, bal_type_id, round_even(sum(amount), 2)::VARCHAR AS total
FROM postings
WHERE month IN ('2017M10', '2017M11', '2017M12', '2018M01')
GROUP BY ALL
