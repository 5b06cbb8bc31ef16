SELECT month AS period, trx_iso_cntry_cd, count(*) AS row_count, coalesce(sum(amount), 0) AS exact_total
FROM delivered_postings
WHERE ready AND trx_date IS NOT NULL
GROUP BY ALL
