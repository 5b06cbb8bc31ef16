SELECT year(trx_date)::INT AS year, trx_iso_cntry_cd, dist_id, bal_type_id,
       round_even(sum(amount) FILTER (quarter(trx_date) = 1), 2) AS q1,
       round_even(sum(amount) FILTER (quarter(trx_date) = 2), 2) AS q2,
       round_even(sum(amount) FILTER (quarter(trx_date) = 3), 2) AS q3,
       round_even(sum(amount) FILTER (quarter(trx_date) = 4), 2) AS q4,
       round_even(sum(amount), 2) AS year_total
FROM postings
WHERE trx_date IS NOT NULL
GROUP BY ALL
