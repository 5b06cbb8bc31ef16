SELECT trx_iso_cntry_cd, dist_id, bal_type_id,
       count(*) AS row_count, sum(amount) AS exact_total, round_even(sum(amount), 2)::VARCHAR AS total
FROM postings
GROUP BY ALL
