SELECT quarter AS period, trx_iso_cntry_cd, dist_id, bal_type_id,
       TIMESTAMP '2018-11-15 06:00:00' AS run_at,
       round_even(sum(amount), 2) AS total,
       round_even(sum(amount) FILTER (loaded_at < TIMESTAMP '2017-12-15 06:00:00'), 2) AS previous_total,
       min(loaded_at) >= TIMESTAMP '2017-12-15 06:00:00' AS is_new
FROM postings
WHERE trx_date IS NOT NULL AND loaded_at < TIMESTAMP '2018-11-15 06:00:00'
GROUP BY ALL
