SELECT trx_iso_cntry_cd, bal_type_id,
       CASE WHEN quarter < '2018Q3' THEN 'before' WHEN quarter = '2018Q3' THEN 'inside'
            WHEN quarter > '2018Q3' THEN 'after' ELSE 'undated' END AS bucket,
       count(*) AS row_count,
       count(*) - count(amount) AS null_amounts,
       coalesce(sum(amount) FILTER (amount > 0), 0) AS credits,
       coalesce(sum(amount) FILTER (amount < 0), 0) AS debits
FROM postings
GROUP BY ALL
