SELECT 'BAL_all_QUARTER-' || quarter || '_11.15.2018-060000.000' AS report,
       trx_iso_cntry_cd, dist_id, bal_type_id, round_even(sum(amount), 2) AS total
FROM postings
WHERE trx_date IS NOT NULL
GROUP BY ALL
