SELECT quarter AS period, trx_iso_cntry_cd, dist_id, bal_type_id,
       count(*) AS row_count, coalesce(sum(amount), 0) AS exact_total
FROM corrected_postings
WHERE trx_date IS NOT NULL
GROUP BY ALL
