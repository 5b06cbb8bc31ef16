SELECT trx_iso_cntry_cd, dist_id, bal_type_id,
       coalesce(sum(amount) FILTER (quarter < '2018Q3'), 0) AS opening,
       coalesce(sum(amount) FILTER (quarter = '2018Q3' AND amount > 0), 0) AS credits,
       coalesce(sum(amount) FILTER (quarter = '2018Q3' AND amount < 0), 0) AS debits,
       coalesce(sum(amount), 0) AS closing,
       count(*) FILTER (quarter = '2018Q3') AS row_count
FROM postings
WHERE quarter <= '2018Q3'
GROUP BY ALL
