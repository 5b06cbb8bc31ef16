SELECT quarter AS period, trx_iso_cntry_cd, bal_type_id,
       row_number() OVER (PARTITION BY quarter, trx_iso_cntry_cd, bal_type_id ORDER BY sum(amount) DESC, dist_id)::INT AS place,
       dist_id, sum(amount) AS exact_total
FROM postings
WHERE trx_date IS NOT NULL AND dist_id IS NOT NULL AND amount IS NOT NULL
GROUP BY quarter, trx_iso_cntry_cd, dist_id, bal_type_id
QUALIFY place <= 10
