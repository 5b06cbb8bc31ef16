SELECT quarter AS period, trx_iso_cntry_cd, dist_id, bal_type_id, round_even(sum(amount), 2)::DECIMAL(38, 2) AS total
FROM verified_postings
WHERE trx_date IS NOT NULL
GROUP BY ALL
