SELECT month AS period, trx_iso_cntry_cd, dist_id, bal_type_id, count(*) AS row_count, sum(amount) AS exact_total,
       max(CASE WHEN loaded_at < TIMESTAMP '2018-09-01' THEN 0 WHEN loaded_at < TIMESTAMP '2018-10-01' THEN 1
                WHEN loaded_at < TIMESTAMP '2018-11-01' THEN 2 ELSE 3 END) AS last_batch
FROM postings
WHERE trx_date IS NOT NULL
GROUP BY ALL
