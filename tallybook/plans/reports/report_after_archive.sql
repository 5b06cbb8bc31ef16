SELECT '2018M10' AS period, trx_iso_cntry_cd, dist_id, bal_type_id,
       sum(amount) FILTER (trx_date <= DATE '2017-12-31') AS brought_forward,
       count(*) FILTER (trx_date > DATE '2017-12-31') AS live_rows,
       round_even(sum(amount), 2)::VARCHAR AS total
FROM postings
WHERE trx_date <= DATE '2018-10-31'
GROUP BY ALL
