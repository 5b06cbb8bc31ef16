SELECT trx_iso_cntry_cd, dist_id, bal_type_id, round_even(sum(amount), 2) AS total
FROM postings
GROUP BY ALL
